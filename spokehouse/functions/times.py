"""Wall-clock arithmetic on `timestamp_ntz` columns.

Trip timestamps have no time zone, so nothing here depends on the session time zone. That rules out
`timestampdiff`, `date_trunc` and `unix_micros`, which first convert to a time-zone-aware timestamp
and so shift values around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a `bigint`, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return int_div(end - start, F.expr("INTERVAL 1 MICROSECOND"))


def round_to_seconds(micros: Column) -> Column:
    """Convert a positive duration from microseconds to seconds, rounding half up."""
    return int_div(micros + MICROS_PER_SECOND // 2, MICROS_PER_SECOND)


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(timestamp) >= 5


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def time_slot(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    since_origin = timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return int_div(since_origin, F.expr(f"INTERVAL {seconds:d} SECONDS"))
