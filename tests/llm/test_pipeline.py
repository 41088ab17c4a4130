from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from spokehouse.llm import tables
from spokehouse.runtime import materialize_to_parquet
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_toxicity import abusive
from tests.llm.texts import prose

_TYPES = {"text": pa.string(), "lang": pa.string(), "source": pa.string()}
_CONFLICTING_COLUMNS = ("row", "score", "kept", "found", "document", "size", "copy")
_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", *_CONFLICTING_COLUMNS),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
}


def write_dataset(folder, **rows_by_table: list[tuple]) -> str:
    for table, columns in _COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=False))
            for row in rows_by_table.get(table, [])
        ]
        schema = pa.schema({name: _TYPES.get(name, pa.int64()) for name in columns})
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{table}.parquet"
        )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # The corpus, toxic text and leaked benchmark item are synthetic.
    benchmark_item = prose(999, 40)
    pipe_delimited_text = " | ".join(prose(203, 90).split())
    dropped_by_stage = {
        "toxicity": {seed: abusive(seed, 150) for seed in range(100, 140)},
        "quality": {200: None, 201: "", 202: "buy now " * 50, 203: pipe_delimited_text},
        "near_duplicates": {
            300: prose(1, 150),
            301: apply_random_edits(prose(2, 150), 0, 1),
        },
        "decontamination": {400: f"{prose(400, 100)} {benchmark_item}"},
    }
    clean_texts = {seed: prose(seed, 150) for seed in range(100)} | {
        None: prose(500, 20_000)
    }
    doc_rows = [
        row
        for group in (clean_texts, *dropped_by_stage.values())
        for row in group.items()
    ]
    sf_dir = write_dataset(
        tmp_path,
        documents=[
            (i, text, "en", ["a", "b", None][(i or 0) % 3], *range(7))
            for i, text in doc_rows
        ],
        labels=[(seed, int(seed >= 100)) for seed in range(130)],
        benchmark=[(1, benchmark_item)],
    )

    docs_df, expected_ids = tables.read_documents(spark, sf_dir), Counter(
        doc_id for doc_id, _ in doc_rows
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, sf_dir))
        expected_ids -= Counter(dropped_by_stage[name].keys())
        assert docs_df.columns == list(_COLUMNS["documents"])
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids, name

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, sf_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= expected_ids.keys()
    assert {row[4:-1] for row in mixed_rows} == {tuple(range(6))}
    assert max(row.copy for row in mixed_rows if row.source == "a") == 1
    assert max(row.copy for row in mixed_rows if row.source is None) == 3


def test_empty_dataset_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path)).collect() == []
