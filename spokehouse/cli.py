"""Run trip analytics jobs on a warehouse.

The exit status is 1 if a job rejects its input or a data quality check fails.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.errors import LoadError, MalformedTextError, SpokehouseError
from spokehouse.functions.months import month_range
from spokehouse.operators import file_checks
from spokehouse.operators.cleaning import TripRules
from spokehouse.operators.trends import ANALYSIS_WINDOW, DateWindow, rider_trend
from spokehouse.plans import (
    adhoc_sql,
    analyses,
    checks,
    legacy,
    loading,
    monthly,
    refresh,
    reports,
)
from spokehouse.plans.backfill import backfill
from spokehouse.plans.catch_up import catch_up_folder
from spokehouse.plans.compaction import compact
from spokehouse.plans.quarantine import outcome_counts, quarantine_build
from spokehouse.plans.repair import repair_stale_batches
from spokehouse.sources import deliveries
from spokehouse.streaming.archives import watch_folder
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import STATION_MART, TRIPS

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"spokehouse {options.command}").getOrCreate()
    try:
        options.run(Warehouse(spark, options.warehouse), options)
    except SpokehouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_monthly(warehouse: Warehouse, options: Namespace) -> None:
    """Load one month, refresh the models, check them and summarize."""
    archives = deliveries.read_archives(
        warehouse.spark, options.archives, [options.month]
    )
    rules = _resolve_rule_overrides(warehouse, options)
    report = monthly.run_month(
        warehouse, archives, options.month, options.full_refresh, rules=rules
    )
    print(report.load)
    _print_report(report)


def _catch_up(warehouse: Warehouse, options: Namespace) -> None:
    """Reload every month whose archives are new or changed, then refresh, check and summarize."""
    report = catch_up_folder(warehouse, options.archives)
    print(*report.loads, sep="\n")
    _print_report(report.run)
    for load in report.loads:
        if load.outcome == "refused":
            raise LoadError(load.source_month, load.reason)


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Load an inclusive range of months."""
    months = month_range(options.first, options.last)
    archives = deliveries.read_archives(warehouse.spark, options.archives, months)
    report = backfill(
        warehouse,
        archives,
        options.first,
        options.last,
        options.build,
        rules=_resolve_rule_overrides(warehouse, options),
        columns_from_header=options.columns_from_header,
    )
    _show_rows(report.rows_per_month)
    if report.checks is not None:
        report.checks.raise_if_failed()


def _load_month(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite one month of the raw table from its archives."""
    archives = deliveries.read_archives(
        warehouse.spark, options.archives, [options.month]
    )
    print(
        loading.load_month(
            warehouse, archives, options.month, options.columns_from_header
        )
    )


def _load_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Load plain CSV files from a directory, overwriting their months in the raw table."""
    files = deliveries.read_csv_files(warehouse.spark, options.folder)
    for load in loading.load_csv_files(warehouse, files):
        if load.outcome == "refused":
            raise LoadError(load.source_month, f"{load.faulty_files} faulty files")


def _inspect(warehouse: Warehouse, options: Namespace) -> None:
    """Count the archives and their records per month and status, without loading any."""
    archives = deliveries.read_archives(warehouse.spark, options.archives)
    inventory = file_checks.archive_inventory(archives)
    if options.output:
        inventory.write.parquet(options.output)
        inventory = warehouse.spark.read.parquet(options.output)
    groups = inventory.groupBy("source_month", "status")
    totals = groups.agg(F.count("*").alias("files"), F.sum("records").alias("records"))
    _show_rows(totals.orderBy("source_month", "status"))


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Build the models from the raw table, for one month or as a full refresh."""
    rules = _resolve_rule_overrides(warehouse, options)
    if options.full_refresh:
        refresh.full_refresh(warehouse, rules=rules)
    elif rules is not None:
        raise SpokehouseError(
            "the rules for a valid trip can only change with --full-refresh"
        )
    else:
        refresh.refresh_month(warehouse, options.month)


def _repair(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the batches whose models no longer match the raw table."""
    repairs = repair_stale_batches(warehouse)
    print(*repairs, sep="\n")
    if blocked := [
        repair.source_month for repair in repairs if repair.status == "blocked"
    ]:
        raise MalformedTextError(
            f"the raw rows of {', '.join(blocked)} cannot be cleaned"
        )


def _build_with_quarantine(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the models, excluding malformed rows, missing ids and duplicate rides."""
    results = quarantine_build(warehouse)
    _show_rows(outcome_counts(warehouse.snapshot()).orderBy("source_month", "outcome"))
    results.raise_if_failed()


def _run_checks(warehouse: Warehouse, options: Namespace) -> None:
    """Run the data quality checks. Summarize the marts if they pass, else show failing rows."""
    snapshot = warehouse.snapshot()
    report = monthly.check_and_summarize(snapshot)
    for check, failing_rows in checks.get_failing_rows(snapshot, report.checks).items():
        print(check)
        subdir = f"{check.table}.{check.column}.{check.name}".replace("|", "+")
        _write_or_show(failing_rows, options.output and f"{options.output}/{subdir}")
    _print_report(report)


def _publish_kpis(warehouse: Warehouse, options: Namespace) -> None:
    """Publish and print the six standard KPIs."""
    reports.publish_kpis(warehouse, warehouse.read(TRIPS))
    for kpi in reports.KPIS:
        _show_rows(
            warehouse.read(reports.kpi_table(kpi)).orderBy("position").drop("position")
        )


def _publish_chart_data(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the data for the four standard charts."""
    snapshot = warehouse.snapshot()
    window = DateWindow(options.start, options.end)
    trend = rider_trend(snapshot.read(TRIPS), window)
    reports.publish_exploration(warehouse, trend, snapshot.read(STATION_MART))
    _show_rows(warehouse.read(reports.TOP_SHARES))


def _analyze(warehouse: Warehouse, options: Namespace) -> None:
    """Run analyses on the trips model and publish each to a table of the same name."""
    for name in options.names:
        analyses.publish_analysis(warehouse, name)


def _build_legacy_tables(warehouse: Warehouse, options: Namespace) -> None:
    """Drop and rebuild the two legacy tables."""
    legacy.build_legacy_tables(warehouse)


def _run_sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a SQL statement over the warehouse's tables."""
    views = adhoc_sql.stored_views(warehouse.snapshot())
    result = adhoc_sql.run_sql(
        warehouse.spark, views, options.statement, dict(options.param)
    )
    _write_or_show(result, options.output)


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Stream new archives into the raw table and all models."""
    watch_folder(
        warehouse, options.archives, options.every, options.max_bytes
    ).awaitTermination()


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact the small files left by streaming writes in all tables."""
    for table in warehouse.snapshot().tables():
        log.info(
            "%s: compacted %d partitions", table.name, len(compact(warehouse, table))
        )


def _list_obsolete_dirs(warehouse: Warehouse, options: Namespace) -> None:
    """List the directories no longer referenced by any table."""
    for path in warehouse.obsolete_folders():
        print(path)


def _resolve_rule_overrides(
    warehouse: Warehouse, options: Namespace
) -> TripRules | None:
    """Return the stored trip rules with CLI overrides applied, or `None` without overrides."""
    values = {
        name: vars(options)[name]
        for name in ("time_formats", "min_seconds", "max_seconds")
    }
    overrides = {name: value for name, value in values.items() if value is not None}
    return (
        replace(refresh.trip_rules(warehouse.snapshot()), **overrides)
        if overrides
        else None
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    """Write `df` as Parquet to a new directory if one is given, else print its first rows."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show_rows(df)


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _print_report(report: monthly.RunReport) -> None:
    report.checks.raise_if_failed()
    print(f"all {len(report.checks.rows)} checks passed")
    for row in [report.summary, *report.latest_days]:
        print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, reads_archives: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if reads_archives:
            command.add_argument(
                "--archives", required=True, help="folder of YYYYMM-*.zip files"
            )
        return command

    def add_rule_args(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        rules = command.add_argument_group(
            "rules for a valid trip, kept for all later builds"
        )
        rules.add_argument(
            "--time-format",
            action="append",
            dest="time_formats",
            help="a further spelling of times, such as 'M/d/yyyy H:mm'; may be repeated",
        )
        rules.add_argument("--min-seconds", type=int)
        rules.add_argument("--max-seconds", type=int)
        return command

    def add_header_arg(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        help_text = "give a new raw table the columns of the first file, not the 13 trip columns"
        command.add_argument(
            "--columns-from-header", action="store_true", help=help_text
        )
        return command

    add_command("catch-up", _catch_up, reads_archives=True)

    command = add_rule_args(
        add_command("monthly-run", _run_monthly, reads_archives=True)
    )
    command.add_argument("--month", default=monthly.DEFAULT_MONTH, metavar="YYYYMM")
    command.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all months"
    )

    command = add_header_arg(
        add_rule_args(add_command("backfill", _backfill, reads_archives=True))
    )
    command.add_argument("first", metavar="FIRST_YYYYMM")
    command.add_argument("last", metavar="LAST_YYYYMM")
    command.add_argument(
        "--build", action="store_true", help="then rebuild and check the models"
    )

    command = add_header_arg(
        add_command("load-month", _load_month, reads_archives=True)
    )
    command.add_argument("month", metavar="YYYYMM")
    add_command("load-csv", _load_csv).add_argument("folder")

    command = add_command("inspect", _inspect, reads_archives=True)
    command.add_argument(
        "--output", help="also write a row per file to this new Parquet folder"
    )

    scope = add_rule_args(
        add_command("refresh", _refresh)
    ).add_mutually_exclusive_group(required=True)
    scope.add_argument("--month", metavar="YYYYMM")
    scope.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all months"
    )

    add_command("repair", _repair)
    add_command("quarantine-build", _build_with_quarantine)
    add_command("check", _run_checks).add_argument(
        "--output", help="write all offending rows below this folder"
    )
    add_command("kpis", _publish_kpis)

    command = add_command("explore", _publish_chart_data)
    command.add_argument(
        "--start", type=date.fromisoformat, default=ANALYSIS_WINDOW.first
    )
    command.add_argument("--end", type=date.fromisoformat, default=ANALYSIS_WINDOW.last)

    add_command("analyze", _analyze).add_argument(
        "names", nargs="+", choices=analyses.ANALYSES
    )
    add_command("legacy-build", _build_legacy_tables)

    command = add_command("sql", _run_sql)
    command.add_argument("statement", help="Spark SQL, with parameters marked :name")
    command.add_argument(
        "--param",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    command = add_command("watch", _watch, reads_archives=True)
    command.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    command.add_argument(
        "--max-bytes", help="most archive bytes per micro-batch, such as 64g"
    )

    add_command("compact", _compact)
    add_command("obsolete", _list_obsolete_dirs)
    return parser
