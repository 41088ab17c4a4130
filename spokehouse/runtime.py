"""Spark runtime helpers for shared scratch space, checkpointing and concurrent jobs."""

import io
import re
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, reduce, wraps
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.errors import SpokehouseError
from spokehouse.filesystem import FileSystem

_MAX_CONCURRENT_JOBS = 8
_LIBRARY_ARCHIVE = "spokehouse-modules.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a session on one machine may leave the setting out; it gets a folder that ends with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SpokehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        parent_dir = tempfile.gettempdir()
        shared_dir = FileSystem(spark, parent_dir).create_temporary_folder(
            parent_dir, "spokehouse"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that lasts until the application exits."""
    parent_dir = get_shared_dir(spark)
    return FileSystem(spark, parent_dir).create_temporary_folder(
        parent_dir, "spokehouse"
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers.

    This is a no-op if the library was imported from an archive, as `--py-files` already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            _LIBRARY_ARCHIVE in name for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{create_scratch_dir(spark)}/{_LIBRARY_ARCHIVE}"
        FileSystem(spark, path).create_file(path, buffer.getvalue())
        sc.addPyFile(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet so Spark has accurate size statistics.

    A downstream join broadcasts the table if its size is below the session's broadcast threshold,
    and shuffles both sides otherwise.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool, and wait for them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with side_jobs(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings for the duration of the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def built_once(build: Callable[..., Any]) -> Callable[..., Any]:
    """Decorate `build` to memoize the column expressions it returns, per SparkContext.

    Each column operation makes several JVM calls, so building a large expression takes longer than
    processing a small batch.
    """
    cached_build = lru_cache(maxsize=32)(lambda _sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
