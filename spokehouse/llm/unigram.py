"""Word unigram model with add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.llm.batches import (
    LARGE_CHUNK_BYTES,
    Ragged,
    lengths_to_offsets,
    chunk_slices,
    split_words,
    sanitize_text,
)
from spokehouse.runtime import materialize_to_parquet, ship_library

# Limits on the frequent-word lookup table sent to tasks: number of words and bytes per word.
MAX_FREQUENT_WORDS = 500_000
_MAX_FREQUENT_BYTES = 64
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""

PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)


@dataclass(frozen=True)
class FrequentWords:
    """Counts of frequent words, looked up locally in each task to avoid hot keys in the join."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def partial_scores(self, distinct_words: pa.Array, texts: Ragged) -> list:
        """Compute `PARTIAL_SCORES_SCHEMA` columns from the lowercased output of `split_words`."""
        indices = (
            pc.index_in(distinct_words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        counts = np.append(self.counts, 0)[indices]
        is_rare = (counts == 0)[texts.values]
        rare_offsets = lengths_to_offsets(texts.sums(is_rare)).astype(np.int32)
        return [
            texts.lengths + 1,
            texts.sums(~is_rare) + (self.ends > 0),
            texts.sums(np.log10(counts + 1.0)[texts.values]) + log10(self.ends + 1),
            pa.ListArray.from_arrays(
                rare_offsets, distinct_words.take(texts.values[is_rare])
            ),
        ]


@dataclass(frozen=True)
class UnigramModel:
    """Word counts for an ASCII-lowercased corpus, including one end token per text."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    frequent: FrequentWords

    @classmethod
    def fit(
        cls, docs: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS
    ) -> "UnigramModel":
        """Count all words. `max_frequent` caps the local lookup table without affecting scores."""
        ship_library(docs.sparkSession)
        partial_counts = docs.select(sanitize_text()).mapInArrow(
            _count_words, "word string, count long"
        )
        counts = materialize_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        log2_bucket = F.floor(F.log2("count"))
        end_token_count = total(F.when(F.col("word") == _END_TOKEN, F.col("count")))
        aggregates = {
            "words": F.count("*"),
            "tokens": F.sum("count"),
            "ends": end_token_count,
        }
        histogram = (
            counts.groupBy(log2_bucket)
            .agg(*aggregates.values())
            .toDF("octave", *aggregates)
        )
        buckets = sorted(histogram.collect(), reverse=True)

        cutoff = np.searchsorted(
            np.cumsum([row.words for row in buckets]), max_frequent, "right"
        )
        is_frequent = log2_bucket.isin([row.octave for row in buckets[:cutoff]])
        lookup = counts.filter(
            is_frequent & (F.octet_length("word") <= _MAX_FREQUENT_BYTES)
        ).toArrow()
        vocab_size, n_tokens, n_texts = (
            sum(row[name] for row in buckets) for name in aggregates
        )
        frequent = FrequentWords(
            lookup["word"].combine_chunks(), lookup["count"].to_numpy(), n_texts
        )
        return cls(counts, n_tokens, vocab_size, frequent)

    def finish(self, partial_scores: DataFrame) -> DataFrame:
        """Join in rare-word counts to compute `n_tokens`, `n_known` and `base_score` per `row`.

        Expects `partial_scores` to be materialized, with `row` as a unique key.
        """
        log_counts = F.log10(F.col("count") + 1).alias("log_counts")
        rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
        rare_scores = rare_words.join(self.counts, "word").select(
            "row", F.lit(0), F.lit(1), log_counts
        )
        all_scores = partial_scores.select(
            "row", "n_tokens", "n_known", "log_counts"
        ).union(rare_scores)
        normalizer = F.sum("n_tokens") * log10(self.tokens + self.distinct_tokens + 1)
        return all_scores.groupBy("row").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (F.sum("log_counts") - normalizer).alias("base_score"),
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0)
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(texts)]})
        for chunk in chunk_slices(
            pc.binary_length(texts).to_numpy(), LARGE_CHUNK_BYTES
        ):
            distinct_words, word_ids = split_words(pc.ascii_lower(texts[chunk]))
            yield pa.record_batch(
                {"word": distinct_words, "count": np.bincount(word_ids.values)}
            )
