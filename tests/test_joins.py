import pytest
from pyspark.sql import functions as F

from spokehouse.operators import joins
from spokehouse.operators.joins import LookupTable
from spokehouse.runtime import create_literal_df, session_settings
from tests.comparison import assert_rows

LEFT_ROWS = [("a", 1, "old"), ("a", 2, "old"), ("b", 3, "old"), (None, 4, "old")]
MATCHED_ROWS = [("a", lane, value) for lane in (1, 2) for value in "xy"]
EXPECTED_BY_JOIN_TYPE = {
    "inner": MATCHED_ROWS,
    "left": [*MATCHED_ROWS, ("b", 3, None), (None, 4, None)],
    "semi": LEFT_ROWS[:2],
    "anti": LEFT_ROWS[2:],
}


@pytest.mark.parametrize("limit", [1 << 20, 10], ids=["broadcast", "shuffled"])
def test_broadcast_and_shuffle_joins_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_df = create_literal_df(
        spark, [("a", "x"), ("a", "y"), (None, "z")], "key string, value string"
    )
    lookup = LookupTable(lookup_df)
    left_df = create_literal_df(spark, LEFT_ROWS, "key string, lane int, value string")
    assert lookup.is_small == (limit > 10)
    for join_type, expected in EXPECTED_BY_JOIN_TYPE.items():
        assert_rows(
            lookup.join(left_df, ["key"], join_type, spread_by=["lane"]), expected
        )


def test_skewed_join_key_is_distributed_across_partitions(spark, without_broadcasts):
    skewed_df = spark.range(4000).withColumn(
        "key", (F.col("id") % 1000 == 0).cast("long")
    )
    joined_df = LookupTable(spark.range(2).toDF("key")).join(
        skewed_df, ["key"], spread_by=["id"]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2100
