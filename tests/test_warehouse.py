from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.errors import ConcurrentWriteError, MissingTableError, SchemaChangeError
from spokehouse.plans.compaction import compact, file_sizes
from spokehouse.runtime import create_literal_df
from spokehouse.warehouse import Table, Warehouse
from tests.comparison import assert_rows

PARTITIONED_TABLE = Table("parts", "batch")
UNPARTITIONED_TABLE = Table("whole")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(
        spark, values, "batch string, amount bigint"
    )


@pytest.fixture
def stored(warehouse, rows):
    with warehouse.draft() as draft:
        draft.overwrite(PARTITIONED_TABLE, rows(("a", 1), ("b", 2)))
    return warehouse


def test_partition_values_round_trip_as_strings(warehouse, rows):
    values = [
        (batch, 1)
        for batch in ["007", "1e5", "", " x", "a/b=c", "50%", "a*[b]{c}", "NULL"]
    ]
    with warehouse.draft() as draft:
        draft.overwrite(PARTITIONED_TABLE, rows(*values))
    assert_rows(warehouse.read(PARTITIONED_TABLE), values)
    assert_rows(
        warehouse.read(PARTITIONED_TABLE, ["a/b=c", ""]), [("a/b=c", 1), ("", 1)]
    )


def test_replace_does_not_rewrite_other_partitions(stored, rows):
    files_before = stored.read(PARTITIONED_TABLE, ["b"]).inputFiles()
    with stored.draft() as draft:
        draft.replace(PARTITIONED_TABLE, rows(("a", 3), ("a", 3)), ["a"])
    assert_rows(stored.read(PARTITIONED_TABLE), [("a", 3), ("a", 3), ("b", 2)])
    assert stored.read(PARTITIONED_TABLE, ["b"]).inputFiles() == files_before


def test_replace_with_empty_df_clears_partitions_and_preserves_schema(stored, rows):
    with stored.draft() as draft:
        draft.replace(PARTITIONED_TABLE, rows(), ["a", "b"])
    assert (
        stored.read(PARTITIONED_TABLE).dtypes == rows().dtypes
        and stored.read(PARTITIONED_TABLE).isEmpty()
    )


def test_failed_draft_leaves_all_tables_unchanged(stored, rows):
    with pytest.raises(KeyboardInterrupt), stored.draft() as draft:
        draft.replace(PARTITIONED_TABLE, rows(("a", 9)), ["a"])
        draft.overwrite(UNPARTITIONED_TABLE, draft.read(PARTITIONED_TABLE))
        raise KeyboardInterrupt
    reopened = Warehouse(stored.spark, stored.root)
    assert_rows(reopened.read(PARTITIONED_TABLE), [("a", 1), ("b", 2)])
    with pytest.raises(MissingTableError):
        reopened.read(UNPARTITIONED_TABLE)


def test_snapshot_is_isolated_from_later_writes(stored, rows):
    snapshot = stored.snapshot()
    with stored.draft() as draft:
        draft.overwrite(PARTITIONED_TABLE, rows(("c", 3)))
    assert_rows(snapshot.read(PARTITIONED_TABLE), [("a", 1), ("b", 2)])


def test_concurrent_write_rejects_second_commit(stored, rows):
    with pytest.raises(ConcurrentWriteError), stored.draft() as stale_draft:
        stale_draft.append(PARTITIONED_TABLE, rows(("a", 8)))
        with stored.draft() as concurrent_draft:
            concurrent_draft.append(PARTITIONED_TABLE, rows(("a", 9)))
    assert_rows(stored.read(PARTITIONED_TABLE, ["a"]), [("a", 1), ("a", 9)])


def test_incremental_write_enforces_schema_ignoring_column_order(stored, rows):
    batch_df = rows(("a", 5))
    schema_changes = {
        ("note",): batch_df.withColumn("note", F.lit("x")),
        ("amount",): batch_df.withColumn("amount", F.lit("5")),
        ("amount", "total"): batch_df.withColumnRenamed("amount", "total"),
    }
    for columns, changed_df in schema_changes.items():
        with pytest.raises(SchemaChangeError) as exc_info, stored.draft() as draft:
            draft.replace(PARTITIONED_TABLE, changed_df, ["a"])
        assert tuple(exc_info.value.columns) == columns
    assert stored.obsolete_folders() == []

    with stored.draft() as draft:
        draft.replace(PARTITIONED_TABLE, batch_df.select("amount", "batch"), ["a"])
    assert_rows(stored.read(PARTITIONED_TABLE), [("a", 5), ("b", 2)])


def test_stage_quarantines_invalid_rows(warehouse, rows):
    validated_df = rows(("a", 1), ("b", -2)).withColumn(
        "fault", F.when(F.col("amount") < 0, "negative")
    )
    staged = warehouse.stage(PARTITIONED_TABLE, validated_df)
    assert_rows(staged.sound.read(warehouse.spark), [("a", 1)])
    assert_rows(staged.faulty.read(warehouse.spark), [("b", -2, "negative")])


def test_replaced_partitions_and_fully_replaced_writes_become_obsolete(stored, rows):
    [first_write_dir] = Path(stored.root, PARTITIONED_TABLE.name).iterdir()
    [partition_a_dir] = first_write_dir.glob("*/batch=a")
    for batch, obsolete_dir in [("a", partition_a_dir), ("b", first_write_dir)]:
        with stored.draft() as draft:
            draft.replace(PARTITIONED_TABLE, rows((batch, 7)), [batch])
        assert stored.obsolete_folders() == [str(obsolete_dir)]


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
def test_compaction_preserves_rows_and_reduces_file_count(warehouse, rows, table):
    for values in [[("a", 1), ("b", 2)], [("a", 1)], [("a", 3)]]:
        with warehouse.draft() as draft:
            draft.append(table, rows(*values))
    assert len(compact(warehouse, table)) == 1
    assert_rows(warehouse.read(table), [("a", 1), ("a", 1), ("a", 3), ("b", 2)])
    assert len(warehouse.read(table).inputFiles()) == len(
        warehouse.snapshot().folders(table)
    )


def test_compaction_rewrites_each_partition_in_its_own_task(stored, rows):
    with stored.draft() as draft:
        draft.append(PARTITIONED_TABLE, rows(("a", None), ("b", 2), ("", 3)))
        draft.append(PARTITIONED_TABLE, rows(("", 3)))
    conf_before = stored.spark.conf.getAll
    assert compact(stored, PARTITIONED_TABLE) == ["", "a", "b"]
    assert stored.spark.conf.getAll == conf_before
    assert_rows(
        stored.read(PARTITIONED_TABLE),
        [("a", 1), ("a", None), ("b", 2), ("b", 2), ("", 3), ("", 3)],
    )
    task_ids = [
        Path(file).name.split("-")[1]
        for file in stored.read(PARTITIONED_TABLE).inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 3
    assert compact(stored, PARTITIONED_TABLE) == []


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
def test_compaction_evenly_splits_large_partition_of_identical_rows(
    warehouse, monkeypatch, table
):
    duplicates_df = warehouse.spark.range(960, numPartitions=48).select(
        F.lit("a"), F.lit(1)
    )
    with warehouse.draft() as draft:
        draft.append(table, duplicates_df.toDF("batch", "amount"))
    assert compact_and_count_rows_per_file(warehouse, table, 3, monkeypatch) == [
        320,
        320,
        320,
    ]


def test_compaction_balances_by_bytes_rather_than_file_count(warehouse, monkeypatch):
    with warehouse.draft() as draft:
        for num_rows, num_files in [(160_000, 64), (32, 32)]:
            ids_df = warehouse.spark.range(num_rows, numPartitions=num_files)
            draft.append(
                PARTITIONED_TABLE,
                ids_df.select(F.lit("a"), F.xxhash64("id")).toDF("batch", "amount"),
            )
    row_counts = compact_and_count_rows_per_file(
        warehouse, PARTITIONED_TABLE, 4, monkeypatch
    )
    assert (
        len(row_counts) == 4 and sum(row_counts) == 160_032 and max(row_counts) < 45_000
    )


def compact_and_count_rows_per_file(warehouse, table, num_files, monkeypatch):
    """Compact a single-partition table, targeting `num_files` files, and return their row counts."""
    total_bytes = file_sizes(warehouse.snapshot(), table).first().bytes
    monkeypatch.setattr(
        "spokehouse.plans.compaction._TARGET_FILE_BYTES", total_bytes // num_files
    )
    compact(warehouse, table)
    row_counts_df = (
        warehouse.read(table)
        .withColumn("file", F.input_file_name())
        .groupBy("file")
        .count()
    )
    return [count for _, count in row_counts_df.collect()]
