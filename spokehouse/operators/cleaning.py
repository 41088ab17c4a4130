"""Parse raw rows into typed trips and filter out rows without a valid duration.

Cleaning is a projection and a filter, so it needs no shuffle and also works on streams. It does
not trim strings or deduplicate rows, and it passes through extra columns such as `source_month`.
The three variants differ only in how they handle malformed values:

- `clean_trips` fails the query, as required when building the trips model;
- `audited_trips` flags the row, so a job can reject the batch without a task failure;
- `valid_trips` treats them as null, for reports that run directly on raw rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.fences import pushdown_barrier
from spokehouse.functions.parsing import (
    empty_to_null,
    is_malformed,
    parse_coordinate,
    parse_time,
    rider_type,
)
from spokehouse.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    round_to_seconds,
)
from spokehouse.runtime import built_once
from spokehouse.schemas import (
    COORDINATE_COLUMNS,
    ERROR_COLUMN,
    TIME_COLUMNS,
    TRIP_COLUMNS,
)


@dataclass(frozen=True)
class TripRules:
    """Inclusive bounds on a trip's unrounded duration, and extra timestamp formats to accept."""

    min_seconds: int = 60
    max_seconds: int = 24 * 60 * 60
    time_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "time_formats", tuple(self.time_formats))


DEFAULT_RULES = TripRules()


def valid_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return typed trips, dropping rows with malformed times and nulling malformed coordinates."""
    filtered = _with_parsed_times(raw, rules).filter(_is_valid_duration(rules))
    return filtered.select("*", *_parse_coordinates()).select(
        *_trip_columns(*raw.columns)
    )


def audited_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return typed trips and rows with malformed timestamps, adding a parse error column."""
    filtered = _with_parsed_times(raw, rules).filter(
        _is_valid_duration(rules) | _parse_error_message(TIME_COLUMNS).isNotNull()
    )
    parse_error = _parse_error_message(TIME_COLUMNS + COORDINATE_COLUMNS).alias(
        ERROR_COLUMN
    )
    parsed = filtered.select("*", pushdown_barrier(*_parse_coordinates()))
    return parsed.select(*_trip_columns(*raw.columns), parse_error)


def clean_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return typed trips, failing on any malformed timestamp or on a trip's malformed coordinate."""
    parse_error = F.col(ERROR_COLUMN)
    validated = audited_trips(raw, rules).filter(
        F.assert_true(parse_error.isNull(), parse_error).isNull()
    )
    return validated.drop(ERROR_COLUMN)


def with_trip_date(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Add `trip_date` to every raw row: the start date for valid trips, otherwise null."""
    trip_date = F.when(
        _is_valid_duration(rules), _parsed_column("started_at").cast("date")
    )
    return _with_parsed_times(raw, rules).select(
        *raw.columns, trip_date.alias("trip_date")
    )


def with_validation_status(
    raw: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add `verdict` to every raw row: `malformed`, `invalid`, or null for a valid trip.

    Valid trips also get `duration_seconds` and a `trip_times` struct of the parsed start and end.
    """
    has_valid_duration = F.coalesce(_is_valid_duration(rules), F.lit(False))
    parse_error = F.coalesce(
        _parse_error_message(TIME_COLUMNS),
        F.when(has_valid_duration, _parse_error_message(COORDINATE_COLUMNS)),
    )
    status = F.when(parse_error.isNotNull(), "malformed").when(
        ~has_valid_duration, "invalid"
    )
    parsed = _with_parsed_times(raw, rules).select(
        "*", pushdown_barrier(*_parse_coordinates())
    )
    is_valid_trip = F.col("verdict").isNull()
    return parsed.withColumn("verdict", status).select(
        *raw.columns,
        "verdict",
        F.when(is_valid_trip, round_to_seconds(F.col("elapsed_micros"))).alias(
            "duration_seconds"
        ),
        F.when(is_valid_trip, F.struct(*map(_parsed_column, TIME_COLUMNS))).alias(
            "trip_times"
        ),
    )


def rejected_rows(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return rejected rows with their raw values and the first matching rejection `reason`."""
    elapsed_micros = F.col("elapsed_micros")
    reason = (
        F.when(_parse_error_message(TIME_COLUMNS).isNotNull(), "malformed_time")
        .when(_parsed_column("started_at").isNull(), "no_start")
        .when(_parsed_column("ended_at").isNull(), "no_end")
        .when(elapsed_micros <= 0, "not_after_start")
        .when(elapsed_micros < rules.min_seconds * MICROS_PER_SECOND, "too_short")
        .otherwise("too_long")
    )
    rejected = _with_parsed_times(raw, rules).filter(
        elapsed_micros.isNull() | ~_is_valid_duration(rules)
    )
    return rejected.select(
        "source_month", "ride_id", *TIME_COLUMNS, reason.alias("reason")
    )


def count_malformed_values(
    raw: DataFrame, batch_column: str = "source_month"
) -> DataFrame:
    """Count occurrences of each malformed timestamp or coordinate, per batch and column."""
    parsers = dict.fromkeys(TIME_COLUMNS, parse_time)
    parsers |= dict.fromkeys(COORDINATE_COLUMNS, parse_coordinate)
    malformed_values = {
        name: F.when(is_malformed(F.col(name), parse(F.col(name))), F.col(name))
        for name, parse in parsers.items()
    }
    stack_args = [
        arg for name, value in malformed_values.items() for arg in (F.lit(name), value)
    ]
    stacked = F.stack(F.lit(len(malformed_values)), *stack_args).alias(
        "column_name", "raw_value"
    )
    return (
        raw.select(batch_column, stacked)
        .filter(F.col("raw_value").isNotNull())
        .groupBy(batch_column, "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def _with_parsed_times(raw: DataFrame, rules: TripRules) -> DataFrame:
    """Add `parsed_started_at`, `parsed_ended_at` and `elapsed_micros`."""
    return raw.select("*", *_parse_times(rules.time_formats)).select(
        "*", _times_and_duration()
    )


@built_once
def _parse_times(time_formats: tuple[str, ...]) -> list[Column]:
    return [
        parse_time(F.col(name), time_formats).alias(f"read_{name}")
        for name in TIME_COLUMNS
    ]


@built_once
def _times_and_duration() -> Column:
    start = F.col("read_started_at")
    end = F.col("read_ended_at")
    elapsed = micros_between(start, end).alias("elapsed_micros")
    return pushdown_barrier(
        start.alias("parsed_started_at"), end.alias("parsed_ended_at"), elapsed
    )


@built_once
def _parse_coordinates() -> list[Column]:
    return [
        parse_coordinate(F.col(name)).alias(f"parsed_{name}")
        for name in COORDINATE_COLUMNS
    ]


@built_once
def _is_valid_duration(rules: TripRules) -> Column:
    min_micros = max(rules.min_seconds * MICROS_PER_SECOND, 1)
    return F.col("elapsed_micros").between(
        min_micros, rules.max_seconds * MICROS_PER_SECOND
    )


@built_once
def _parse_error_message(names: tuple[str, ...]) -> Column:
    """Return an error message for the first malformed column in `names`, or null if none."""
    messages = [
        F.when(
            is_malformed(F.col(name), _parsed_column(name)),
            F.concat(F.lit(f"malformed {name}: "), name),
        )
        for name in names
    ]
    return F.coalesce(*messages)


@built_once
def _trip_columns(*raw_names: str) -> list[Column]:
    started_date = _parsed_column("started_at").cast("date")
    return [
        *[_typed_column(name).alias(name) for name in raw_names],
        round_to_seconds(F.col("elapsed_micros")).alias("duration_seconds"),
        started_date.alias("started_date"),
        F.trunc(started_date, "month").alias("started_month"),
    ]


def _typed_column(name: str) -> Column:
    if name in TIME_COLUMNS + COORDINATE_COLUMNS:
        return _parsed_column(name)
    if name == "member_casual":
        return rider_type(F.col(name))
    return empty_to_null(F.col(name)) if name in TRIP_COLUMNS else F.col(name)


def _parsed_column(name: str) -> Column:
    return F.col(f"parsed_{name}")
