from collections import Counter
from math import floor

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.mixing import explode_copies, plan_mix
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 100, "a": 1, "b": 10, "é": 0, None: 9}
    rows = [(None, source, "word " * size) for source, size in sizes.items()] + [
        (5, "é", None)
    ]
    docs_df = create_literal_df(spark, rows, SCHEMA).withColumns(
        {"rate": F.lit("x"), "weight": F.lit(-1)}
    )
    plan_df = plan_mix(docs_df, (1, 2, 3)).select(
        "source", "source_size", "target", "weight"
    )
    expected = [("B", 100, 60.0), ("a", 1, 3.0), ("b", 10, 30.0), (None, 9, 27.0)]
    expected += [("é", 0, 0.0)] * 2
    assert_rows(plan_df, [(*row, -1) for row in expected])


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(
    spark, without_broadcasts
):
    source_col = F.when(F.col("id") % 4 == 0, "small").when(
        F.col("id") % 40 != 1, "hot"
    )
    docs_df = spark.range(8000).select(
        F.col("id").alias("doc_id"),
        source_col.alias("source"),
        F.lit("two words").alias("text"),
    )
    weights_df = create_literal_df(
        spark, [("small", 3.0), ("hot", 2.0)], "source string, weight double"
    )
    plan_df = plan_mix(docs_df.union(docs_df.limit(1)), weights_df)
    rows = plan_df.collect()
    assert all(row.copies - floor(row.rate) in (0, 1) for row in rows)
    assert len({row.copies for row in rows if row.doc_id == 0}) == 1
    for name, target in [("small", 9601.2), ("hot", 6400.8), (None, 0)]:
        source_rows = [row for row in rows if row.source == name]
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.05
        )

    repartitioned_mix_df = explode_copies(
        plan_mix(docs_df.union(docs_df.limit(1)).repartition(3), weights_df)
    )
    copy_counts = Counter(row.doc_id for row in repartitioned_mix_df.collect())
    assert copy_counts == Counter(row.doc_id for row in rows for _ in range(row.copies))


def test_empty_input_returns_empty_mix(spark):
    assert (
        explode_copies(plan_mix(create_literal_df(spark, [], SCHEMA), (1, 2))).collect()
        == []
    )
