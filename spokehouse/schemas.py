"""Column names and the all-string schema of the raw trips table."""

from pyspark.sql.types import StringType, StructField, StructType

# Columns of a published trip file, in raw table order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
TIME_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

# Accepted rider types. Any other value is treated as unknown (null).
RIDER_TYPES = ("member", "casual")

# Holds the validation error, if any, for rows that are validated on write.
ERROR_COLUMN = "fault"

RAW_COLUMNS = ("source_month", *TRIP_COLUMNS)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])
