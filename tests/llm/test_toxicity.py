from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.toxicity import ToxicityModel
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, prose

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults are made up for the test.
INSULTS = ["blorgface", "snarfwit", "gronk", "zibbler"]


def abusive(seed: int, words: int) -> str:
    rng = Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def generate_corpus(seeds: range) -> list[tuple[int, str]]:
    return [
        (seed, (prose if seed % 5 else abusive)(seed, 20 + seed * 7 % 300))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        *generate_corpus(range(400)),
        (400, None),
        (401, ""),
        (None, "no id"),
        *generate_corpus(range(3)),
    ]
    labels = [(seed, int(seed % 5 == 0 and seed < 400)) for seed in range(450)]
    labels += [(0, 0), (1, None), (None, 1)]
    return ToxicityModel.fit(
        create_documents_df(spark, rows),
        create_literal_df(spark, labels, LABELS_SCHEMA),
        250,
    )


def test_classifies_held_out_texts_accurately(spark, model):
    scored_rows = model.score(
        create_documents_df(spark, generate_corpus(range(1000, 1300)))
    ).collect()
    assert sum(row.predicted == (row.doc_id % 5 == 0) for row in scored_rows) >= 297
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )


def test_retains_edge_case_rows_and_detects_toxicity_in_long_text(spark, model):
    benign_text = "the antigronk of the unzibbler " + prose(3, 40)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000), benign_text]),
        (None, "one"),
        (None, "one"),
    ]
    toxic_rows = [
        (50, f"{prose(1, 20_000)} {abusive(2, 600)}"),
        (51, "You GRONKS, you Snarfwit!"),
    ]
    docs_df = create_documents_df(spark, clean_rows + toxic_rows).withColumn(
        "score", F.lit("own")
    )
    assert_rows(model.drop_toxic(docs_df), [(*row, "own") for row in clean_rows])
    assert [
        row.score for row in model.score(docs_df.filter("doc_id < 3")).collect()
    ] == [0, 0, 0]


def test_model_without_training_data_flags_nothing(spark):
    untrained = ToxicityModel.fit(
        create_documents_df(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        untrained.score(create_documents_df(spark, [(1, abusive(1, 50))]))
        .first()
        .predicted
        == 0
    )
    assert untrained.score(create_documents_df(spark, [])).collect() == []
