import os

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from spokehouse.runtime import session_settings
from spokehouse.warehouse import Warehouse
from tests import odd_data
from tests.builders import write_dataset

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries and a DST time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return get_sample_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small dataset with many ties, duplicates and nulls, but no malformed raw rows."""
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **odd_data.tables(malformed=False)
    )


@pytest.fixture(scope="session")
def malformed_dir(tmp_path_factory) -> str:
    """Write a dataset like odd_dir, plus malformed timestamps and coordinates in the raw table."""
    return write_dataset(
        tmp_path_factory.mktemp("malformed"), **odd_data.tables(malformed=True)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def times_opened(monkeypatch):
    """Return a function that counts how often a table's month partition was opened for reading."""
    opened_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        opened_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return lambda table, month: sum(
        f"/{table.name}/" in path and path.endswith(f"={month}")
        for path in opened_paths
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the join plans used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
