"""Exceptions raised when a job rejects its input. A rejected change is never published."""

from collections.abc import Sequence


class SpokehouseError(Exception):
    """Base class of all errors raised by this library."""


class InvalidMonthError(SpokehouseError):
    """A month is not in YYYYMM format, or a month range is reversed."""


class MissingArchivesError(SpokehouseError):
    """Some of the requested months have no complete archive."""

    def __init__(self, months: Sequence[str]):
        super().__init__(f"no archive for {', '.join(months)}")
        self.months = list(months)


class HeaderDriftError(SpokehouseError):
    """Some archive headers differ from the columns of the raw table."""


class LoadError(SpokehouseError):
    """A month failed to load. Its existing rows are unchanged."""

    def __init__(self, month: str, reason: str):
        super().__init__(f"month {month} was not loaded: {reason}")
        self.month = month


class MalformedTextError(SpokehouseError):
    """A batch contains unparseable timestamps or coordinates, so it cannot be cleaned."""


class SchemaChangeError(SpokehouseError):
    """The schema of an incremental write does not match the target table."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(
            f"columns differ from those of table {table}: {', '.join(columns)}"
        )
        self.columns = list(columns)


class MissingTableError(SpokehouseError):
    """A table was read before any job had built it."""


class ConcurrentWriteError(SpokehouseError):
    """Another job published to the warehouse while this one was preparing its change."""


class MartOwnerError(SpokehouseError):
    """A stream tried to overwrite a mart maintained by batch refreshes."""


class ChecksFailedError(SpokehouseError):
    """At least one data quality check failed."""
