"""Helpers for the YYYYMM month strings that identify batches."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.errors import InvalidMonthError
from spokehouse.functions.times import int_div

# Six ASCII digits ending in 01 to 12. Valid as both a Python and a Java regex.
MONTH_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def require_month(month: str | None) -> str:
    """Return `month` if it is a valid YYYYMM, else raise `InvalidMonthError`."""
    if not isinstance(month, str) or not re.fullmatch(MONTH_PATTERN, month):
        raise InvalidMonthError(f"expected a month written YYYYMM, got {month!r}")
    return month


def month_range(first: str, last: str) -> list[str]:
    """Return all months from `first` to `last`, inclusive."""
    if require_month(first) > require_month(last):
        raise InvalidMonthError(f"the range {first} to {last} is reversed")
    years = range(int(first[:4]), int(last[:4]) + 1)
    all_months = (
        f"{year:04d}{number:02d}" for year in years for number in range(1, 13)
    )
    return [month for month in all_months if first <= month <= last]


def is_month(text: Column) -> Column:
    return text.rlike(rf"\A{MONTH_PATTERN}\z")


def month_of(date_col: Column | str) -> Column:
    """Format a date or wall-clock timestamp as YYYYMM."""
    return F.lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def month_index(month: Column) -> Column:
    """Convert YYYYMM to a sequential month index, or null if the month is invalid."""
    yyyymm = F.when(is_month(month), month.try_cast("int"))
    return int_div(yyyymm, 100) * 12 + yyyymm % 100 - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` value back to YYYYMM."""
    return F.format_string("%04d%02d", int_div(index, 12), index % 12 + 1)
