"""Build station time series from a raw trip stream.

Without a watermark, windows would never be evicted and the state store would duplicate the whole
table. Instead, each micro-batch is aggregated independently and merged into the stored table,
rewriting only the affected weekly partitions. Daily partitions would create too many small files.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators import flows, marts
from spokehouse.runtime import cached
from spokehouse.streaming.sink import start_publish_stream
from spokehouse.streaming.trips import clean_trip_stream
from spokehouse.warehouse import Draft, Table, Warehouse

# Partitioned by the Monday of the week containing the hour, or the session's last trip start.
STATION_HOURS = Table("station_hours", "week")
BUSY_SPELLS = Table("station_busy_spells", "week")

# Key in `notes` for the maximum number of date boundaries crossed by any stored session.
_LONGEST_SPELL_KEY = "longest_spell_days"


def stream_station_hours(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain trip start and end counts per station and clock hour."""
    visits = flows.station_visits(clean_trip_stream(raw, warehouse))
    visit_events = visits.select("station_name", "at", "is_start")
    return start_publish_stream(
        visit_events, warehouse, "station_hours", _upsert_hourly_flow, every
    )


def stream_busy_spells(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize trip starts per station. A late trip that bridges two sessions merges them."""
    starts = clean_trip_stream(raw, warehouse).select(
        "start_station_name", "started_at"
    )
    return start_publish_stream(
        starts, warehouse, "busy_spells", _merge_busy_spells, every
    )


def _upsert_hourly_flow(draft: Draft, visits: DataFrame) -> None:
    with cached(
        flows.hourly_flow(visits).withColumn("week", _week_start("hour_start"))
    ) as new_counts:
        hourly_counts, weeks = new_counts, _collect_distinct_periods(new_counts, "week")
        if draft.has(STATION_HOURS):
            sum_exprs = [
                F.sum(name).alias(name) for name in ("trip_starts", "trip_ends")
            ]
            combined = draft.read(STATION_HOURS, weeks).unionByName(new_counts)
            hourly_counts = combined.groupBy("station_name", "hour_start", "week").agg(
                *sum_exprs
            )
        draft.replace(STATION_HOURS, hourly_counts.hint("rebalance", "week"), weeks)


def _merge_busy_spells(draft: Draft, starts: DataFrame) -> None:
    """Merge new trip starts into the stored sessions they may overlap or extend."""
    key_cols = ["start_station_name", "first_started_at"]
    max_span_days = draft.notes.get(_LONGEST_SPELL_KEY, 0)
    with (
        cached(flows.build_partial_sessions(starts)) as new_sessions,
        cached(
            _find_candidate_spells(draft, new_sessions, max_span_days)
        ) as candidates,
        cached(
            flows.merge_sessions(candidates.drop("week").unionByName(new_sessions))
        ) as merged,
    ):
        sessions = merged.withColumn("week", _week_start("last_started_at"))
        if weeks := _collect_distinct_periods(candidates, "week"):
            sessions = marts.replace_rows_by_key(
                draft.read(BUSY_SPELLS, weeks), candidates.select(key_cols), sessions
            )
        draft.replace(BUSY_SPELLS, sessions.hint("rebalance", "week"), weeks)
        span_days = merged.agg(
            F.max(F.datediff("last_started_at", "first_started_at"))
        ).first()[0]
        draft.notes[_LONGEST_SPELL_KEY] = max(max_span_days, span_days or 0)


def _find_candidate_spells(
    draft: Draft, new_sessions: DataFrame, max_span_days: int
) -> DataFrame:
    """Return stored sessions sharing a station and date with a new session, padded by the gap."""
    if not draft.has(BUSY_SPELLS):
        return new_sessions.limit(0).withColumn("week", _week_start("last_started_at"))

    def explode_dates(sessions: DataFrame, margin_seconds: int) -> DataFrame:
        margin = F.make_dt_interval(secs=F.lit(margin_seconds))
        start = F.col("first_started_at") - margin
        end = F.col("last_started_at") + margin
        dates = F.sequence(
            F.unix_date(start.cast("date")), F.unix_date(end.cast("date"))
        )
        return sessions.withColumn("date", F.explode(dates))

    new_by_date = explode_dates(new_sessions, flows.SESSION_GAP_SECONDS)
    dates = _collect_distinct_periods(new_by_date, F.date_from_unix_date("date"))
    end_dates = {
        date + timedelta(offset)
        for date in dates
        for offset in range(max_span_days + 1)
    }
    week_partitions = {str(day - timedelta(day.weekday())) for day in end_dates}
    stored_by_date = explode_dates(draft.read(BUSY_SPELLS, week_partitions), 0)
    return (
        stored_by_date.join(new_by_date, ["start_station_name", "date"], "semi")
        .drop("date")
        .distinct()
    )


def _week_start(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "week").cast("string")


def _collect_distinct_periods(df: DataFrame, period: Column | str) -> set:
    """Collect distinct periods to the driver. The result size is bounded by the date range."""
    return {value for (value,) in df.select(period).distinct().collect()}
