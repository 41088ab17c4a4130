"""Declarative data quality checks and their failing rows. Checks are report-only."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.runtime import built_once, create_literal_df, union_all


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one table column. Separate composite key columns with `|`."""

    table: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def suspect_value(self) -> Column:
        """Return a row's string grouping key for this check, or null if the row cannot fail."""

    @staticmethod
    @abstractmethod
    def failures(row_count: Column) -> Column:
        """Return the number of failures for a candidate value that occurs in `row_count` rows."""

    @abstractmethod
    def offenders(self, table: DataFrame) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class NotNull(Check):
    """Report one failure per row with a null value. Empty strings pass."""

    name = "not_null"

    def suspect_value(self) -> Column:
        return F.when(F.col(self.column).isNull(), "")

    @staticmethod
    def failures(row_count: Column) -> Column:
        return row_count

    def offenders(self, table: DataFrame) -> DataFrame:
        return table.filter(F.col(self.column).isNull())


@dataclass(frozen=True)
class Unique(Check):
    """Report one failure per duplicated key. Keys containing a null pass."""

    name = "unique"

    def suspect_value(self) -> Column:
        key_columns = [F.col(name) for name in self.column.split("|")]
        if len(key_columns) == 1:
            return key_columns[0].cast("string")
        all_non_null = reduce(and_, [column.isNotNull() for column in key_columns])
        return F.when(
            all_non_null,
            F.to_json(F.array(*[column.cast("string") for column in key_columns])),
        )

    @staticmethod
    def failures(row_count: Column) -> Column:
        return (row_count > 1).cast("bigint")

    def offenders(self, table: DataFrame) -> DataFrame:
        grouped = table.filter(self.suspect_value().isNotNull()).groupBy(
            *self.column.split("|")
        )
        return grouped.agg(F.count("*").alias("row_count")).filter(
            F.col("row_count") > 1
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Report one failure per distinct value not in `values`. Nulls pass."""

    values: tuple[str, ...]
    name = "accepted_values"

    def suspect_value(self) -> Column:
        value = F.col(self.column)
        return F.when(~value.isin(*self.values), value.cast("string"))

    @staticmethod
    def failures(row_count: Column) -> Column:
        return F.lit(1)

    def offenders(self, table: DataFrame) -> DataFrame:
        invalid_rows = table.filter(self.suspect_value().isNotNull())
        return invalid_rows.groupBy(self.column).agg(F.count("*").alias("row_count"))


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`.

    All checks run as one query that scans each table once, reading only the checked columns. Only
    candidate values are shuffled, after map-side partial aggregation.
    """
    checks = tuple(checks)
    table_names = dict.fromkeys(check.table for check in checks)
    candidates = union_all(
        tables[name].select(_stack_candidate_values(checks, name))
        for name in table_names
    )
    failures_by_value = (
        candidates.filter(F.col("value").isNotNull())
        .groupBy("check", "value")
        .count()
        .select("check", _failure_count(checks).alias("found"))
    )
    check_metadata = create_literal_df(
        candidates.sparkSession,
        [
            (index, check.table, check.column, check.name)
            for index, check in enumerate(checks)
        ],
        "check int, table_name string, column_name string, check_name string",
    )
    failures_by_check = failures_by_value.groupBy("check").agg(
        total("found").alias("failures")
    )
    report = check_metadata.join(failures_by_check, "check", "left").fillna(
        {"failures": 0}
    )
    return report.withColumn("passed", F.col("failures") == 0).drop("check")


@built_once
def _stack_candidate_values(checks: tuple[Check, ...], table: str) -> Column:
    indexed_checks = [
        (index, check) for index, check in enumerate(checks) if check.table == table
    ]
    exprs = [
        expr
        for index, check in indexed_checks
        for expr in (F.lit(index), check.suspect_value())
    ]
    return F.stack(F.lit(len(indexed_checks)), *exprs).alias("check", "value")


@built_once
def _failure_count(checks: tuple[Check, ...]) -> Column:
    failure_exprs = []
    for check_type in dict.fromkeys(type(check) for check in checks):
        indexes = [
            index for index, check in enumerate(checks) if type(check) is check_type
        ]
        failure_exprs.append(
            F.when(F.col("check").isin(indexes), check_type.failures(F.col("count")))
        )
    return F.coalesce(*failure_exprs)
