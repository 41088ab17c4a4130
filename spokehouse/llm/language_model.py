"""Train a causal self-attention language model on a corpus, and score texts with it.

The network predicts the class of the next subword, and corpus counts give the subword's probability
within its class (Goodman, 2001). This yields a normalized distribution over the whole vocabulary at
a fraction of the cost of a full softmax. Training runs for one epoch using iterative parameter
mixing (McDonald, Hall and Mann, 2010): in each phase every task runs Adam on its partition from the
same initial weights, and Spark averages the results. Only the weights are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import unigram
from spokehouse.llm.attention import ForwardPass, ModelConfig, Windows
from spokehouse.llm.batches import (
    LARGE_CHUNK_BYTES,
    Ragged,
    lengths_to_offsets,
    chunk_slices,
    split_words,
    sanitize_text,
    with_metrics,
    with_text_metrics,
)
from spokehouse.llm.optimizer import Adam
from spokehouse.llm.vocabularies import Vocabulary
from spokehouse.runtime import materialize_to_parquet, ship_library

# (percentage of texts, learning rate) for each training phase. Early phases are short, because
# weights that have diverged across tasks do not average well.
TRAINING_SCHEDULE = ((6, 0.02), (19, 0.01), (75, 0.003))
_WINDOWS_PER_STEP = 128


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, plus each subword id's embedding row, class and in-class log probability.

    The id after the last vocabulary id serves as both the end-of-text and the start-of-text token.
    """

    vocabulary: Vocabulary
    shape: ModelConfig
    parameters: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        config: ModelConfig = ModelConfig(),
    ) -> "LanguageModel":
        """Train on every `text`. The weights depend slightly on how the rows are partitioned."""

        def encode(texts: pa.Array) -> list[pa.Array]:
            return [
                _pack_token_ids(
                    vocabulary, vocabulary.encode(*split_words(pc.ascii_lower(texts)))
                )
            ]

        encoded_df = with_text_metrics(docs, encode, "ids binary").select("ids")
        return _train(materialize_to_parquet(encoded_df), vocabulary, config)

    @classmethod
    def untrained(
        cls, vocabulary: Vocabulary, config: ModelConfig, counts: np.ndarray
    ) -> "LanguageModel":
        """Initialize a model, using `counts` to bin subwords into classes of roughly equal frequency.

        Word-initial subwords are grouped separately, and the end-of-text token has its own class.
        The most frequent subwords each get an embedding row; the rest share their class's row.
        """
        token_probs = (counts + 0.01) / (counts + 0.01).sum()
        is_word_start = [piece.startswith(b" ") for piece in vocabulary.pieces]
        order = np.lexsort((-token_probs[:-1], is_word_start))
        cumulative_probs = (
            np.cumsum(token_probs[order]) - token_probs[order]
        ) / token_probs[:-1].sum()
        class_ids = np.zeros(len(token_probs), np.int16)
        class_ids[order] = 1 + np.minimum(
            cumulative_probs * (config.classes - 1), config.classes - 2
        )
        class_probs = np.bincount(class_ids, token_probs, config.classes)

        frequent_ids = np.argsort(-token_probs, kind="stable")[
            : config.inputs - config.classes
        ]
        embedding_rows = class_ids.astype(np.int32)
        embedding_rows[frequent_ids] = config.classes + np.arange(len(frequent_ids))
        parameters = config.initial_parameters(class_probs)
        in_class_log_probs = np.log(token_probs / class_probs[class_ids])
        return cls(
            vocabulary,
            config,
            parameters,
            embedding_rows,
            class_ids,
            in_class_log_probs,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the log10 probability of the full `text` and its end token, without a shuffle."""

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            ids = self.vocabulary.encode(*split_words(pc.ascii_lower(texts)))
            return [self.log10_probabilities(ids)]

        return with_text_metrics(docs, score_batch, "score double")

    def log10_probabilities(self, ids: Ragged) -> np.ndarray:
        ids_with_eos, windows = self.windows(ids)
        batch_starts = range(0, len(windows), _WINDOWS_PER_STEP)
        batches = (windows[start : start + _WINDOWS_PER_STEP] for start in batch_starts)
        log_probs = [
            ForwardPass(self.shape, self.parameters, batch).log_probabilities()
            for batch in batches
        ]
        return ids_with_eos.sums(
            np.concatenate(log_probs) + self.log_share[ids_with_eos.values]
        ) / np.log(10)

    def windows(self, ids: Ragged) -> tuple[Ragged, Windows]:
        """Return the token sequences with end tokens appended, and their context windows."""
        targets = np.insert(ids.values, ids.offsets[1:], len(self.class_of) - 1)
        ids_with_eos = Ragged(targets, lengths_to_offsets(ids.lengths + 1))
        inputs = Ragged(self.input_of[np.roll(targets, 1)], ids_with_eos.offsets)
        return ids_with_eos, Windows.cut(
            inputs, self.class_of[targets], self.shape.stride
        )


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows. Each text is tokenized once.

    Returns one row per input row: `doc_id`, `held_out`, the network's log10 probability as `score`,
    and the word unigram model's `n_tokens` (words plus the end token), `n_known`, `train_tokens`
    and `base_score`. Both models ignore ASCII case and treat all whitespace alike.

    A null text is treated as empty and scored on its end token only. Long texts are not truncated.
    Rows with a null `held_out` are used for training. Duplicate rows each count and get equal
    scores. With no training rows, scores come from untrained models. Other columns are ignored.
    """
    flagged_df = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    baseline = unigram.UnigramModel.fit(flagged_df.filter(~F.col("held_out")))
    encode = partial(_encode_texts, vocabulary, baseline.frequent)
    schema = f"ids binary, {unigram.PARTIAL_SCORES_SCHEMA}"
    encoded_df = with_metrics(
        flagged_df, sanitize_text(), encode, schema, LARGE_CHUNK_BYTES
    )
    staged_df = materialize_to_parquet(
        encoded_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    model = _train(
        staged_df.filter(~F.col("held_out")).select("ids"), vocabulary, config
    )

    def score_batch(ids: pa.Array) -> list[np.ndarray]:
        return [
            model.log10_probabilities(
                Ragged.from_binary(ids, _token_id_dtype(vocabulary))
            )
        ]

    scored_df = with_metrics(staged_df, F.col("ids"), score_batch, "score double")
    baseline_df = baseline.finish(staged_df)
    joined_df = scored_df.select("row", "doc_id", "held_out", "score").join(
        baseline_df, "row"
    )
    return joined_df.select(
        "doc_id", "held_out", *baseline_df.drop("row").columns, "score"
    )


def _train(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: ModelConfig
) -> LanguageModel:
    vocab_size = len(vocabulary.pieces) + 1

    def count_tokens(chunks: Iterable[Ragged]) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for ids in chunks:
            counts += np.bincount(ids.values, minlength=vocab_size)
            counts[-1] += len(ids)
        return counts

    model = LanguageModel.untrained(
        vocabulary,
        config,
        _sum_vectors(encoded_df, vocabulary, count_tokens, vocab_size),
    )
    hash_bucket = F.pmod(F.xxhash64("ids"), F.lit(100))
    start_bucket = 0
    for percent, rate in TRAINING_SCHEDULE:
        phase_df = encoded_df.filter(
            hash_bucket.between(start_bucket, start_bucket + percent - 1)
        )
        sums = _sum_vectors(
            phase_df,
            vocabulary,
            partial(_descend, model, rate),
            len(model.parameters) + 1,
        )
        if sums[-1]:
            model = replace(model, parameters=(sums[:-1] / sums[-1]).astype(np.float32))
        start_bucket += percent
    return model


def _descend(model: LanguageModel, rate: float, chunks: Iterable[Ragged]) -> np.ndarray:
    """Train on one partition. Return the weights scaled by the window count, followed by that count."""
    optimizer = Adam(model.parameters, rate)
    rng = np.random.default_rng(0)
    n_windows = 0
    for ids in chunks:
        windows = model.windows(ids)[1]
        n_steps = -(-len(windows) // _WINDOWS_PER_STEP)
        for batch_indices in np.array_split(rng.permutation(len(windows)), n_steps):
            optimizer.step(
                ForwardPass(
                    model.shape, optimizer.parameters, windows[batch_indices]
                ).gradient()
            )
        n_windows += len(windows)
    return np.append(optimizer.parameters, 1).astype(np.float64) * n_windows


def _sum_vectors(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    compute_vector: Callable[[Iterable[Ragged]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one vector per partition in a shuffle, so only the total is collected to the driver."""

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Ragged]:
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["ids"]).to_numpy(), LARGE_CHUNK_BYTES
            ):
                yield Ragged.from_binary(
                    batch["ids"][chunk], _token_id_dtype(vocabulary)
                )

    def emit_nonzero_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(iter_chunks(batches))
        yield pa.record_batch(
            {"index": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    ship_library(encoded_df.sparkSession)
    entries_df = encoded_df.mapInArrow(emit_nonzero_entries, "index long, value double")
    sums = entries_df.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["index"].to_numpy(), sums["value"].to_numpy(), size)


def _encode_texts(
    vocabulary: Vocabulary, frequent: unigram.FrequentWords, texts: pa.Array
) -> Sequence:
    words = split_words(pc.ascii_lower(texts))
    return [
        _pack_token_ids(vocabulary, vocabulary.encode(*words)),
        *frequent.partial_scores(*words),
    ]


def _pack_token_ids(vocabulary: Vocabulary, ids: Ragged) -> pa.Array:
    return Ragged(
        ids.values.astype(_token_id_dtype(vocabulary)), ids.offsets
    ).to_binary()


def _token_id_dtype(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.pieces))
