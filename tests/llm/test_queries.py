"""Test the dataset queries against reference implementations and held-out labels."""

import hashlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from spokehouse.llm import queries
from tests.brute_force import read_table
from tests.comparison import assert_rows
from tests.llm.test_decontamination import extract_terms
from tests.llm.test_near_duplicates import extract_shingles


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table(data_dir, "documents")}


def read_labels(data_dir: str, label_column: str) -> dict[int, int]:
    return {row["doc_id"]: row[label_column] for row in read_table(data_dir, "labels")}


def test_similarity_classes_include_all_near_duplicate_pairs(spark, data_dir, docs):
    shingle_sets = {i: extract_shingles(doc["text"]) for i, doc in docs.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    actual = {
        row.doc_id: row for row in queries.similarity_classes(spark, data_dir).collect()
    }
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        neighbors = [
            i
            for i, n in overlaps.items()
            if 5 * n >= 4 * (len(shingles) + len(shingle_sets[i]) - n)
        ]
        assert actual[doc_id].n_links == len(neighbors)
        assert {actual[other].class_id for other in neighbors} <= {
            actual[doc_id].class_id
        }
        assert neighbors or actual[doc_id].class_id == doc_id


def test_contamination_report_matches_brute_force_ngram_lookup(spark, data_dir, docs):
    items_by_ngram = defaultdict(set)
    for item in read_table(data_dir, "benchmark"):
        words = extract_terms(item["text"])
        for start in range(len(words) - 12):
            items_by_ngram[tuple(words[start : start + 13])].add(str(item["item_id"]))
    expected = []
    for doc_id, doc in docs.items():
        words = extract_terms(doc["text"])
        match_starts = [
            i for i in range(len(words)) if tuple(words[i : i + 13]) in items_by_ngram
        ]
        n_matched = len(
            {start + offset for start in match_starts for offset in range(13)}
        )
        item_ids = sorted(
            {
                item
                for i in match_starts
                for item in items_by_ngram[tuple(words[i : i + 13])]
            }
        )
        checksum = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                n_matched,
                len(item_ids),
                checksum,
                0 < len(words) <= 20 * n_matched,
            )
        )
    assert_rows(
        queries.contamination_report(spark, data_dir).drop("n_near_items"), expected
    )


def test_toxicity_on_held_out_labels(spark, large_data_dir):
    labels = read_labels(large_data_dir, "toxic")
    predictions_by_label = defaultdict(list)
    for row in (
        queries.toxicity_scores(spark, large_data_dir).filter("held_out").collect()
    ):
        predictions_by_label[labels.get(row.doc_id)].append(row.predicted)
    assert (
        mean(predictions_by_label[1]) >= 0.8 and mean(predictions_by_label[0]) <= 0.01
    )


def test_quality_verdicts_match_labels(spark, data_dir):
    labels = read_labels(data_dir, "quality")
    kept_by_label = defaultdict(list)
    for row in (
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    ):
        kept_by_label[labels.get(row.doc_id)].append(row.kept)
    assert mean(kept_by_label[1]) >= 0.99 and mean(kept_by_label[0]) <= 0.1


def test_language_model_scores_high_quality_held_out_text_higher(spark, data_dir, docs):
    labels = read_labels(data_dir, "quality")
    per_char_scores = defaultdict(list)
    for row in (
        queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    ):
        per_char_scores[labels.get(row.doc_id)].append(
            row.score / docs[row.doc_id]["n_chars"]
        )
    assert mean(per_char_scores[0]) < mean(per_char_scores[1]) < 0


def test_source_mix_size_approximates_corpus_size(spark, data_dir, docs):
    rows = queries.source_mix(spark, data_dir).collect()
    targets = {docs[row.doc_id]["source"]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.05
    )
    assert all(row.taken <= 3 * row.size for row in rows)
