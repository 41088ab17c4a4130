"""Parse raw strings into typed values. Unparseable input returns null, regardless of ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.schemas import RIDER_TYPES

_MIN_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_MAX_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS.ffffff")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def parse_time(text: Column, time_formats: Sequence[str] = ()) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff]` or any given Spark datetime pattern as `timestamp_ntz`.

    A plain cast would interpret `2024` or `45474` as a year, so the string must also have a full
    timestamp's length and start with a four-digit year. These checks are much cheaper than a regex.
    """
    text = F.trim(text)
    has_full_length = F.octet_length(text).between(
        _MIN_TIMESTAMP_LENGTH, _MAX_TIMESTAMP_LENGTH
    )
    starts_with_year = (F.instr(text, "-") == 5) & (text >= "0001")
    iso_parsed = F.when(
        has_full_length & starts_with_year, text.try_cast("timestamp_ntz")
    )
    return F.coalesce(
        iso_parsed, *(_parse_with_format(text, pattern) for pattern in time_formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse as UTC so DST transitions in the session time zone cannot shift or reject the value."""
    as_utc = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} Z"))
    since_epoch = F.unix_micros(as_utc) * F.expr("INTERVAL 1 MICROSECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def parse_coordinate(text: Column) -> Column:
    """Parse a decimal string as a double, without a range check.

    A plain cast would also accept `NaN`, `inf` and `41.9d`, all of which end in a letter.
    """
    has_numeric_suffix = F.substring(F.rtrim(text), -1, 1).between(".", "9")
    return F.when(has_numeric_suffix, text.try_cast("double"))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether `text` is non-empty but failed to parse. Never returns null."""
    return parsed.isNull() & text.isNotNull() & (text != "")


def rider_type(label: Column) -> Column:
    """Normalize `label` to an accepted rider type, or null. Ignores case but does not trim.

    Nearly all labels match exactly and take the first branch, skipping the regex.
    """
    normalized = F.when(label.isin(*RIDER_TYPES), label)
    for name in RIDER_TYPES:
        normalized = normalized.when(label.rlike(rf"(?i)\A{name}\z"), name)
    return normalized
