"""Read source files into DataFrames, from either a directory or a table.

Every function returns one row per file, with `file_name`, `modified_at`, `size`, `source_month`
(null if the file belongs to no batch), `zipped` and `content`. Spark reads `content` only for jobs
that select it, and always through Hadoop, regardless of file size. Storage errors therefore fail
the task in the JVM and are retried, while a decompression error always indicates a corrupt file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.functions.months import MONTH_PATTERN, require_month
from spokehouse.functions.parsing import empty_to_null
from spokehouse.runtime import checkpoint, union_all
from spokehouse.sources.streams import file_stream_reader

_BYTES_PER_TASK = 32 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_archives(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read a directory of `YYYYMM-*.zip` archives, optionally restricted to `months`.

    Pass `months` when known: a downstream filter cannot stop Spark from reading the other files.
    """
    reader = spark.read.format("binaryFile")
    if months is not None:
        reader = reader.option(
            "pathGlobFilter", "{" + ",".join(map(require_month, months)) + "}-*"
        )
    return as_archives(_read_all_files(reader.load(folder)))


def read_archive_stream(
    spark: SparkSession, folder: str, max_bytes: str | None = None
) -> DataFrame:
    """Stream archives from a directory, up to about `max_bytes` (e.g. `64g`) per micro-batch."""
    reader = (
        file_stream_reader(spark, max_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return as_archives(
        _normalize_file_columns(reader.option("pathGlobFilter", "*.zip").load(folder))
    )


def list_empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte archives in a directory, which `read_archive_stream` skips."""
    scan_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    )
    return as_archives(_normalize_file_columns(_find_empty_files(scan_df)))


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in a directory recursively.

    A file's batch comes from its `source_month=YYYYMM` subdirectory or, in a flat layout, from a
    file name of the form `YYYYMM-*.csv`.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    scan_df = reader.option("pathGlobFilter", "*.[cC][sS][vV]").load(folder)
    month_from_path = F.regexp_extract("path", r"/source_month=([^/]+)/[^/]+\z", 1)
    month_from_name = F.regexp_extract("file_name", r"\A([^-]+)-", 1)
    month = F.coalesce(empty_to_null(month_from_path), empty_to_null(month_from_name))
    return _to_deliveries(_read_all_files(scan_df), month, "file_bytes", zipped=False)


def as_archives(files: DataFrame) -> DataFrame:
    """Convert archive rows (`file_name`, `modified_at`, `file_bytes`) to the delivery schema.

    `source_month` is null for partial downloads (`.zip.part`) and names without a valid month.
    """
    month = F.regexp_extract("file_name", rf"(?s)\A({MONTH_PATTERN})-.*\.zip\z", 1)
    return _to_deliveries(files, empty_to_null(month), "file_bytes", zipped=True)


def as_csv_files(files: DataFrame) -> DataFrame:
    """Convert `file_name`, `modified_at`, `source_month` and `file_text` to the delivery schema."""
    return _to_deliveries(files, F.col("source_month"), "file_text", zipped=False)


def filter_archives_by_month(archives: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return the fully downloaded archives for the given months.

    The file name range is redundant with the month filter, but allows predicate pushdown.
    """
    first_month = min(months, default="")
    last_month = max(months, default="")
    in_name_range = F.col("file_name").between(f"{first_month}-", f"{last_month}.")
    return archives.filter(in_name_range & F.col("source_month").isin(*months))


def _read_all_files(scan_df: DataFrame) -> DataFrame:
    """Return one row per listed file, with the partition count based on total input size.

    By default, Spark starts a task for every few dozen small files and skips zero-byte files,
    which must fail the load.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    sizes = union_all([scan_df.select("length"), _list_file_paths(scan_df)]).coalesce(
        parallelism
    )
    num_skipped_expr = F.count("file_path") - F.count("length")
    num_skipped, total_bytes = sizes.agg(num_skipped_expr, total("length")).first()
    non_empty = scan_df.coalesce(max(parallelism, total_bytes // _BYTES_PER_TASK))
    return _normalize_file_columns(
        union_all([non_empty, checkpoint(_find_empty_files(scan_df))])
        if num_skipped
        else non_empty
    )


def _list_file_paths(scan_df: DataFrame) -> DataFrame:
    """Return every `file_path` in the scan's file index, without copying the list to Python."""
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    java_dataset = spark._jsparkSession.createDataset(paths, string_encoder)
    return DataFrame(java_dataset.toDF(), spark).toDF("file_path")


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    url_path = F.parse_url("file_path", F.lit("PATH")).alias("url_path")
    scanned_paths = scan_df.select("_metadata.file_path").select(url_path)
    path = F.url_decode(F.replace("url_path", F.lit("+"), F.lit("%2B"))).alias("path")
    empty_cols = F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content")
    return (
        _list_file_paths(scan_df)
        .select(url_path)
        .subtract(scanned_paths)
        .select(path, *empty_cols)
    )


def _normalize_file_columns(files: DataFrame) -> DataFrame:
    modified_at = (
        F.col("modificationTime")
        if "modificationTime" in files.columns
        else F.lit(None)
    )
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        modified_at.cast("timestamp").alias("modified_at"),
        "length",
        F.col("content").alias("file_bytes"),
    )


def _to_deliveries(
    files: DataFrame, month: Column, content_col: str, *, zipped: bool
) -> DataFrame:
    size = F.col("length") if "length" in files.columns else F.octet_length(content_col)
    return files.select(
        "file_name",
        "modified_at",
        size.cast("bigint").alias("size"),
        month.alias("source_month"),
        F.lit(zipped).alias("zipped"),
        F.col(content_col).cast("binary").alias("content"),
    )
