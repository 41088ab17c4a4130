from collections import Counter
from dataclasses import replace
from math import isfinite, log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.attention import ForwardPass, ModelConfig, Windows
from spokehouse.llm.batches import Ragged, lengths_to_offsets
from spokehouse.llm.language_model import LanguageModel, score_corpus
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    prose,
    split_words,
)

TINY_MODEL_SHAPE = ModelConfig(inputs=7, width=4, stride=3, classes=5)


def make_tiny_model_case() -> tuple[np.ndarray, Ragged, np.ndarray]:
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([1, 3, 11, 4])
    inputs = Ragged(rng.integers(0, TINY_MODEL_SHAPE.inputs, offsets[-1]), offsets)
    targets = rng.integers(0, TINY_MODEL_SHAPE.classes, offsets[-1])
    return rng.normal(0, 0.6, TINY_MODEL_SHAPE.offsets[-1]), inputs, targets


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def test_batched_windows_match_per_token_causal_attention():
    parameters, inputs, targets = make_tiny_model_case()
    weights = TINY_MODEL_SHAPE.unpack(parameters)
    expected = []
    for position, doc_start in enumerate(inputs.offsets[inputs.owners]):
        window_start = (
            doc_start
            + max((position - doc_start) // TINY_MODEL_SHAPE.stride - 1, 0)
            * TINY_MODEL_SHAPE.stride
        )
        context = weights["embedding"][inputs.values[window_start : position + 1]][::-1]
        bias = weights["distance_bias"][: len(context)]
        attention = softmax(context @ (context[0] @ weights["query"]) + bias)
        hidden = np.clip(context[0] + attention @ context @ weights["value"], -1, 1)
        class_probs = softmax(hidden @ weights["output"] + weights["output_bias"])
        expected.append(class_probs[targets[position]])
    forward_pass = ForwardPass(
        TINY_MODEL_SHAPE,
        parameters,
        Windows.cut(inputs, targets, TINY_MODEL_SHAPE.stride),
    )
    assert forward_pass.log_probabilities() == pytest.approx(np.log(expected))


def test_gradient_matches_finite_differences():
    parameters, inputs, targets = make_tiny_model_case()
    windows = Windows.cut(inputs, targets, TINY_MODEL_SHAPE.stride)

    def loss(perturbed: np.ndarray) -> float:
        return (
            -ForwardPass(TINY_MODEL_SHAPE, perturbed, windows)
            .log_probabilities()
            .mean()
        )

    steps = 1e-6 * np.eye(len(parameters))
    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert ForwardPass(
        TINY_MODEL_SHAPE, parameters, windows
    ).gradient() == pytest.approx(numerical_grad, abs=1e-6)


def test_token_probabilities_sum_to_one_within_each_class(byte_vocabulary):
    counts = np.random.default_rng(0).zipf(1.5, len(byte_vocabulary.pieces) + 1) - 1.0
    model = LanguageModel.untrained(byte_vocabulary, ModelConfig(), counts)
    class_sums = np.bincount(model.class_of, np.exp(model.log_share))
    assert class_sums[np.unique(model.class_of)] == pytest.approx(1)


def test_attention_learns_dependencies_beyond_previous_token(spark, byte_vocabulary):
    pairs = {"cat": "milk", "dog": "bone", "bird": "seed", "horse": "grass"}

    def generate_text(seed: int, foods: dict[str, str]) -> str:
        animals = Random(seed).choices(list(foods), k=150)
        return " ".join(
            f"the {animal} wants some {foods[animal]}" for animal in animals
        )

    train_df = create_documents_df(
        spark, [(seed, generate_text(seed, pairs)) for seed in range(1500)]
    ).coalesce(1)
    model = LanguageModel.fit(
        train_df, byte_vocabulary, replace(ModelConfig(), width=16)
    )
    swapped = dict(zip(pairs, reversed(pairs.values()), strict=True))
    test_df = create_documents_df(
        spark, [(0, generate_text(-5000, pairs)), (1, generate_text(-5000, swapped))]
    )
    correct_score, swapped_score = (
        row.score / 150 for row in model.score(test_df).orderBy("doc_id").collect()
    )
    assert swapped_score < 2 * log10(1 / 4) < correct_score < 0


def test_base_scores_match_smoothed_unigram_reference(spark, byte_vocabulary):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 20_000), "THE unseen Word"]
        )
    ]
    rows += [(None, "the river"), (4, "twice " + "y" * 100), (4, "twice " + "y" * 100)]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"score": F.lit("old"), "row": F.lit(0)}
    )
    scored_rows = score_corpus(
        docs_df, F.col("doc_id") % 3 == 0, byte_vocabulary
    ).collect()

    token_lists = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, is_held_out in zip(token_lists, held_out, strict=True)
        if not is_held_out
        for t in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens, is_held_out in zip(
        rows, token_lists, held_out, strict=True
    ):
        base_score = sum(
            log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )
    assert_rows([row[:-1] for row in scored_rows], expected)
    assert all(isfinite(row.score) and row.score < 0 for row in scored_rows)
    assert min(scored_rows, key=lambda row: row.score).n_tokens == 20_001


def test_handles_empty_training_set_or_corpus(spark, byte_vocabulary):
    (row,) = score_corpus(
        create_documents_df(spark, [(1, "a b")]), F.lit(True), byte_vocabulary
    ).collect()
    assert row[:-1] == (1, True, 3, 0, 0, 0.0) and isfinite(row.score)
    assert (
        score_corpus(
            create_documents_df(spark, []), F.lit(False), byte_vocabulary
        ).collect()
        == []
    )
