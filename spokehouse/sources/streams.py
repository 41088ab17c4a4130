"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spokehouse.schemas import RAW_SCHEMA

# By default, Spark silently skips files more than a week older than the newest one it has seen.
# Late-arriving files that keep their original modification time must still be processed.
_MAX_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession, max_bytes: str | None = None
) -> DataStreamReader:
    """Return a reader for files of any age, up to about `max_bytes` (e.g. `64g`) per trigger."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def read_raw_trip_stream(
    spark: SparkSession, folder: str, max_bytes: str | None = None
) -> DataFrame:
    """Stream raw trips (all string columns) from the Parquet files in a directory, recursively."""
    reader = file_stream_reader(spark, max_bytes).option("recursiveFileLookup", "true")
    return reader.schema(RAW_SCHEMA).parquet(folder)
