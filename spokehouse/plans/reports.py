"""Multi-table reports that are published to the warehouse atomically."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators import concentration, kpis, trends
from spokehouse.runtime import checkpoint, run_concurrently, union_all
from spokehouse.warehouse import Snapshot, Table, Warehouse

log = logging.getLogger(__name__)

KPIS = {
    "month": kpis.trips_by_month,
    "month_rider": kpis.riders_by_month,
    "weekday": kpis.trips_by_weekday,
    "hour": kpis.trips_by_hour,
    "duration": kpis.duration_by_rider,
    "top_stations": kpis.top_stations,
}
RIDER_CHARTS = {
    "volume": trends.volume_pivot,
    "share": trends.share_pivot,
    "duration": trends.duration_pivot,
}
TOP_SHARES = Table("station_top_shares")


def kpi_table(kpi: str) -> Table:
    return Table(f"kpi_{kpi}")


def chart_table(chart: str) -> Table:
    return Table(f"chart_{chart}")


def publish_kpis(warehouse: Warehouse, trips: DataFrame) -> None:
    """Compute and publish the six KPIs from a single scan of `trips`.

    Each KPI has its own table and schema, plus a `position` column that preserves row order.
    """
    cube = checkpoint(kpis.kpi_cube(trips))
    _publish_tables(
        warehouse,
        {kpi_table(kpi): _with_position(build(cube)) for kpi, build in KPIS.items()},
    )


def kpi_overview(snapshot: Snapshot) -> DataFrame:
    """Union the published KPI tables, tagging each row with its `kpi` and its key as `label`."""
    kpi_rows = union_all(
        snapshot.read(kpi_table(kpi)).withColumn("kpi", F.lit(kpi)) for kpi in KPIS
    )
    key_columns = ("started_month", "day_of_week", "hour_of_day", "start_station_name")
    return kpi_rows.select(
        "kpi",
        "position",
        F.coalesce(*[F.col(key).cast("string") for key in key_columns]).alias("label"),
        "rider_type",
        "trips",
        "avg_duration_minutes",
        "median_duration_minutes",
    )


def publish_exploration(
    warehouse: Warehouse, rider_trend: DataFrame, stations: DataFrame
) -> dict[int, float | None]:
    """Publish the data for the three rider trend charts and the station concentration chart.

    Returns the share of all trip starts at the busiest 10 and 20 percent of stations.
    """
    trend, curve = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(rider_trend),
        lambda: checkpoint(concentration.concentration_curve(stations)),
    )
    tables = {chart_table(chart): pivot(trend) for chart, pivot in RIDER_CHARTS.items()}
    tables |= {
        chart_table("concentration"): curve,
        TOP_SHARES: concentration.top_shares(curve),
    }
    _publish_tables(warehouse, tables)
    shares = {
        row.top_percent: row.trip_share for row in warehouse.read(TOP_SHARES).collect()
    }
    log.info("share of starts by top percentage of stations: %s", shares)
    return shares


def chart_points(snapshot: Snapshot) -> DataFrame:
    """Return the published chart data in long format, with one row per plotted point."""
    series = list(trends.RIDER_SERIES)
    daily = union_all(
        snapshot.read(chart_table(chart))
        .unpivot(F.col("started_date").alias("point_date"), series, "series", "value")
        .withColumn("chart", F.lit(chart))
        for chart in RIDER_CHARTS
    )
    series_window = Window.partitionBy("chart", "series").orderBy("point_date")
    curve = snapshot.read(chart_table("concentration")).select(
        F.lit("concentration").alias("chart"),
        F.lit("stations").alias("series"),
        F.col("station_rank").alias("position"),
        "station_pct",
        F.col("cumulative_share").alias("value"),
    )
    points = union_all(
        [daily.withColumn("position", F.row_number().over(series_window)), curve]
    )
    return points.select(
        "chart", "series", "position", "point_date", "station_pct", "value"
    )


def _with_position(sorted_df: DataFrame) -> DataFrame:
    """Add row numbers to a sorted KPI result, which has at most three rows per calendar month."""
    indexed_df = sorted_df.withColumn(
        "position", F.monotonically_increasing_id()
    ).coalesce(1)
    return indexed_df.withColumn(
        "position", F.row_number().over(Window.orderBy("position"))
    )


def _publish_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    with warehouse.draft() as draft:
        writes = [partial(draft.overwrite, table, df) for table, df in tables.items()]
        run_concurrently(warehouse.spark, *writes)
