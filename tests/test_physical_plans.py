"""Tests for physical plan properties that query results on small datasets cannot verify."""

import re

import pytest

from spokehouse.operators.trends import trend_and_station_starts
from spokehouse.plans import loading
from spokehouse.queries import audits, kpis, predictions, stations, trends, trips
from spokehouse.runtime import session_settings
from spokehouse.warehouse.tables import RAW
from tests.builders import EDGE_CASES, make_raw_df


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_cleaning_has_no_shuffle_and_parses_each_value_once(spark, data_dir, plan):
    plan_text = plan(trips.clean_trips(spark, data_dir))
    assert count_shuffles(plan_text) == 0
    assert (plan_text.count("as timestamp_ntz"), plan_text.count("as double")) == (2, 4)


def test_daily_mart_reads_three_columns_and_shuffles_once(spark, data_dir, plan):
    plan_text = plan(trips.trips_daily(spark, data_dir))
    assert get_scanned_columns(plan_text) == {"started_at", "ended_at", "member_casual"}
    assert count_shuffles(plan_text) == 1


def test_top_stations_avoids_global_sort(spark, data_dir, plan):
    assert "TakeOrderedAndProject" in plan(kpis.top_stations(spark, data_dir))


def test_mart_summary_scans_raw_table_once(spark, data_dir, plan):
    assert plan(trips.mart_summary(spark, data_dir)).count("ReadSchema") == 1


def test_chart_queries_do_not_rescan_raw_table(spark, data_dir, plan):
    for df in trend_and_station_starts(trips.read_trips(spark, data_dir)):
        assert "trips_raw" not in plan(df)


def test_trip_shuffles_use_salted_keys(spark, data_dir, plan, without_broadcasts):
    plan_text = plan(predictions.unusual_trip_scores(spark, data_dir))
    exchanges = re.findall(r"Exchange\nInput .*?: (.*)\nArguments: (.*)", plan_text)
    shuffle_keys = [key for columns, key in exchanges if "duration_seconds" in columns]
    assert shuffle_keys and all("lane" in key for key in shuffle_keys)


def test_source_month_filter_prunes_partitions(spark, warehouse, plan):
    loading.overwrite_raw_table(warehouse, make_raw_df(spark, EDGE_CASES))
    plan_text = plan(warehouse.read(RAW).where("source_month = '202408'"))
    assert re.search(r"PartitionFilters: .*source_month#\d+ = 202408", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        trips.station_activity,
        audits.duplicate_ride_ids,
        stations.route_matrix,
        stations.station_daily_flow,
        stations.station_monthly_ranking,
        stations.nearest_station_starts,
        trends.peak_trips_in_progress,
        trends.daily_rolling_trend,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_need_no_python_udf_cross_join_or_broadcast(
    spark, data_dir, plan, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(query(spark, data_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|Broadcast", plan_text)
