from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.lsh_forest import LSHForest
from spokehouse.llm.near_duplicates import (
    drop_near_duplicates,
    shingle_hashes,
    with_duplicate_clusters,
)
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, prose, split_words


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def are_similar(left: set, right: set) -> bool:
    return bool(left) and 5 * len(left & right) >= 4 * len(left | right)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [extract_shingles(text) for _, text in rows]
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and are_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for start, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        member_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append((doc_id, min(member_ids, default=None), len(neighbors[start])))
    return result


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_clusters_and_link_counts_match_brute_force(spark):
    """Variants straddle the similarity threshold and span several tiles; chain endpoints are dissimilar."""
    variants = [apply_random_edits(prose(1, 100), seed, seed % 3) for seed in range(90)]
    chain = [make_numbered_words(shift, shift + 60) for shift in range(0, 120, 5)]
    at_threshold = [
        make_numbered_words(1000, 1024),
        make_numbered_words(1000, 1020),
        make_numbered_words(1000, 1030),
    ]
    long_texts = [
        prose(2, 20_000),
        apply_random_edits(prose(2, 20_000), 0, 100),
        prose(2, 10_000),
    ]
    boilerplate = [f"{prose(3, 60)} {prose(seed, 20)}" for seed in range(100, 130)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE ",
        *variants,
        *chain,
        *at_threshold,
        *long_texts,
        *boilerplate,
    ]
    id_edge_cases = [
        (None, variants[1]),
        (None, "no id"),
        (None, "no id"),
        (3, "one"),
        (3, "two"),
    ]
    rows = [*enumerate(texts), *id_edge_cases]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"class_id": F.lit("old"), "found": F.lit(1)}
    )
    clustered_df = with_duplicate_clusters(docs_df, block_texts=20)
    assert clustered_df.columns == ["doc_id", "text", "class_id", "found", "n_links"]
    assert_rows(
        clustered_df.select("doc_id", "class_id", "n_links"),
        brute_force_near_duplicates(rows),
    )


def test_keeps_one_row_per_cluster(spark, without_broadcasts):
    text, other_text = prose(1, 200), prose(2, 200)
    expected_rows = [
        (1, apply_random_edits(text, 1, 1)),
        (4, other_text),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, text),
        (3, text),
        (None, text),
        (4, other_text),
        (None, "alone"),
    ]
    docs_df = create_documents_df(spark, duplicate_rows + expected_rows).withColumn(
        "row", F.lit(0)
    )
    assert_rows(drop_near_duplicates(docs_df), [(*row, 0) for row in expected_rows])


def test_empty_input_returns_no_clusters(spark):
    assert with_duplicate_clusters(create_documents_df(spark, [])).collect() == []


def test_prefixes_shorten_until_theoretical_and_measured_recall_meet_target():
    assert LSHForest(target_recall=0.99).ascend({}) == 8
    assert LSHForest().ascend({8: 1000}) == 6
    assert LSHForest().ascend({8: 1000, 5: 1}) == 5
    assert LSHForest(threshold=0.5).ascend({}) == 1


def test_prefix_collision_rate_at_threshold_matches_theory():
    texts = [
        make_numbered_words(start, start + size)
        for start in range(0, 20_000, 50)
        for size in (44, 36)
    ]
    signatures = LSHForest().signatures(shingle_hashes(pa.array(texts), 5))
    prefixes = signatures.flatten().to_numpy().reshape(len(texts), -1) >> 16
    is_collision = prefixes[::2] == prefixes[1::2]
    assert np.mean(is_collision) == pytest.approx(0.8**6, abs=0.02)
    assert is_collision.any(axis=1).all()
