"""Score toxicity by comparing how well two zstandard dictionaries compress a text.

Each window of a text is compressed with one dictionary trained on toxic text and one trained on
non-toxic text. Windows are binned by the number of bytes the toxic dictionary saves. The likelihood
ratio of each bin, and the mapping from a text's total to a probability, are calibrated on texts
held out from dictionary training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    release_memory,
    sanitize_text,
    with_text_metrics,
)
from spokehouse.llm.compression import Dictionaries, Spelled
from spokehouse.llm.optimizer import sigmoid
from spokehouse.runtime import union_all

THRESHOLD = 0.7
MAX_ROWS_PER_LABEL = 4000
MAX_BYTES_PER_LABEL = 8 << 20

_BYTE_SAVINGS_THRESHOLDS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 20)
# Candidate toxic fractions of a text. The most likely is used so short passages are not diluted.
_TOXIC_FRACTIONS = (1.0, 1 / 4, 1 / 16, 1 / 64)
_NUM_FOLDS = 4
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with per-bin toxic/non-toxic likelihood `ratios` and calibration `weights`."""

    dictionaries: Dictionaries
    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_ROWS_PER_LABEL,
        max_bytes: int = MAX_BYTES_PER_LABEL,
    ) -> "ToxicityModel":
        """Train on a sample of `docs` (`doc_id`, `text`) joined to `labels` (`doc_id`, `toxic`).

        The sample is selected by id hash and limited to `max_rows` whole texts and `max_bytes` per
        label. Texts over an eighth of `max_bytes` are skipped. Null labels and ids are ignored, a
        document with both labels is treated as toxic, and duplicate texts count once.
        """
        doc_ids = docs.select("doc_id").distinct()
        doc_labels = (
            labels.join(doc_ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        toxic_rate = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
        model = cls.from_texts(
            *_collect_sample(_sample_by_label(docs, doc_labels, max_rows, max_bytes)),
            toxic_rate
        )
        release_memory()
        return model

    @classmethod
    def from_texts(
        cls, texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float
    ) -> "ToxicityModel":
        """Train a model and calibrate it to `toxic_rate`, the toxic fraction of the corpus."""
        sample = Spelled.of(texts)
        release_memory()
        folds = np.zeros(len(texts), int)
        folds[np.argsort(is_toxic, kind="stable")] = np.arange(len(texts)) % _NUM_FOLDS
        histograms = np.zeros((len(texts), len(_BYTE_SAVINGS_THRESHOLDS) + 1))
        for fold in np.unique(folds):
            is_held_out = folds == fold
            fold_dictionaries = Dictionaries.train(
                sample.only(~is_held_out), is_toxic[~is_held_out]
            )
            histograms[is_held_out] = _savings_histogram(
                fold_dictionaries.savings(sample.only(is_held_out))
            )
        toxic_counts, nontoxic_counts = (
            histograms[mask].sum(axis=0) + 1 for mask in (is_toxic, ~is_toxic)
        )
        ratios = (
            toxic_counts
            / toxic_counts.sum()
            / (nontoxic_counts / nontoxic_counts.sum())
        )
        class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
        sample_weights = (
            np.where(is_toxic, toxic_rate, 1 - toxic_rate) * len(texts) / class_sizes
        )
        weights = _fit_calibration(
            _log_likelihood_features(histograms, ratios), is_toxic, sample_weights
        )
        return cls(Dictionaries.train(sample, is_toxic), ratios, weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        savings = self.dictionaries.savings(Spelled.of(texts))
        logits = (
            _log_likelihood_features(_savings_histogram(savings), self.ratios)
            @ self.weights
        )
        return sigmoid(logits) * (savings.lengths > 0)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

        Scoring uses only `text`, untruncated, and needs no shuffle. Null and blank texts score 0,
        and a model trained without toxic examples flags nothing. Duplicate rows get the same score,
        and existing columns with these names are overwritten.
        """
        scored = with_text_metrics(
            docs, lambda texts: [self.probabilities(texts)], "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop the rows that `score` flags as toxic, preserving the input columns."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"), threshold)
        return scored.filter(F.col("predicted") == 0).select("row.*")


def _sample_by_label(
    docs: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Take a stratified sample. The broadcast and window cover at most `max_rows` ids per label."""
    hashed_labels = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    sampled_ids = union_all(
        hashed_labels.filter(F.col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    cumulative_window = Window.partitionBy("toxic").orderBy("draw")
    return (
        texts.filter(F.octet_length("text") <= max_bytes // 8)
        .groupBy("toxic", "draw")
        .agg(F.min("text").alias("text"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter(F.col("bytes") <= max_bytes)
        .select("toxic", "text")
        .distinct()
    )


def _collect_sample(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect the texts and labels, sorted so that the order is independent of partitioning."""
    table = sample.toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])
    return table["text"].combine_chunks(), table["toxic"].to_numpy() == 1


def _savings_histogram(savings: Ragged) -> np.ndarray:
    """Count each text's windows, binned by the number of byte savings thresholds they reach."""
    bin_ids = np.searchsorted(_BYTE_SAVINGS_THRESHOLDS, savings.values, "right")
    return np.column_stack(
        [
            savings.sums(bin_ids == bin_id)
            for bin_id in range(len(_BYTE_SAVINGS_THRESHOLDS) + 1)
        ]
    )


def _log_likelihood_features(histograms: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return an intercept and log-likelihood ratio per text, damped as windows are correlated."""
    window_log_ratios = np.log1p(np.outer(ratios - 1, _TOXIC_FRACTIONS))
    max_log_ratio = (histograms @ window_log_ratios + 2 * np.log(_TOXIC_FRACTIONS)).max(
        axis=1
    )
    return np.column_stack([np.ones(len(histograms)), np.arcsinh(max_log_ratio / 4)])


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - is_toxic)) + _L2_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= 0.5 * np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights
