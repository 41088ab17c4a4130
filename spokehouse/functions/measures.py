"""Aggregates and ratios shared by several reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spokehouse.functions.times import int_div
from spokehouse.schemas import RIDER_TYPES

# Fits any count or sum of microseconds, with spare precision for scaling.
WIDE_INTEGER = DecimalType(26, 0)


def rider_counts(suffix: str) -> list[Column]:
    """Count trips per accepted rider type, as `member_<suffix>` and `casual_<suffix>`."""
    rider = F.col("member_casual")
    return [F.count_if(rider == name).alias(f"{name}_{suffix}") for name in RIDER_TYPES]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def mean_minutes(seconds: Column | str = "duration_seconds") -> Column:
    """Compute the mean duration in minutes from integer seconds.

    Summing integers and dividing once makes the result independent of partitioning.
    """
    return F.try_divide(F.sum(seconds), F.count(seconds) * 60)


def rounded_ratio(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Divide two positive integers, rounding half up to the scale of `result_type`.

    Uses integer arithmetic so that ties such as 1.005 round correctly.
    """
    dividend = dividend.cast(WIDE_INTEGER)
    divisor = divisor.cast(WIDE_INTEGER)
    unscaled_value = int_div(
        dividend * (2 * 10**result_type.scale) + divisor, divisor * 2
    )
    return (unscaled_value * F.lit(Decimal(1).scaleb(-result_type.scale))).cast(
        result_type
    )
