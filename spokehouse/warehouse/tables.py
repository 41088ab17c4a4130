"""Core warehouse table definitions.

    trips_raw -> trips -+-> daily_subtotals ----------> trips_daily
                        '-> station_activity_monthly -> station_activity

All tables up to and including the subtotals are partitioned by batch, so a monthly run reads and
writes one partition of each. The two marts are rolled up from the subtotals and never read trips.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and optional string partition column, used for partition overwrites."""

    name: str
    partition_by: str | None = None


RAW = Table("trips_raw", "source_month")
LOADED_FILES = Table("loaded_files", "source_month")
TRIPS = Table("trips", "source_month")
DAILY_SUBTOTALS = Table("daily_subtotals", "source_month")
STATION_MONTHLY = Table("station_activity_monthly", "source_month")
DAILY_MART = Table("trips_daily")
STATION_MART = Table("station_activity")

MODELS = (TRIPS, STATION_MONTHLY, DAILY_MART, STATION_MART)
