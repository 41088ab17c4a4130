"""Run the analyses that depend only on the trips model and write their results to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokehouse.learning.rhythms import rhythm_clusters
from spokehouse.learning.unusual import unusual_trip_scores
from spokehouse.network.communities import communities
from spokehouse.network.flow_rank import flow_rank
from spokehouse.network.identity import identity_groups
from spokehouse.operators import (
    audits,
    concentration,
    flows,
    proximity,
    sketches,
    stations,
    trends,
)
from spokehouse.warehouse import Table, Warehouse
from spokehouse.warehouse.tables import TRIPS

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "spillover": audits.spillover,
    "volume_anomalies": trends.volume_anomalies,
    "vehicle_usage": trends.vehicle_usage,
    "peak_in_progress": flows.peak_in_progress,
    "route_matrix": flows.route_matrix,
    "frequent_routes": sketches.frequent_routes,
    "off_dock_starts": proximity.off_dock_starts,
    "station_ranking": concentration.monthly_ranking,
    "station_durations": stations.duration_percentiles,
    "station_names": stations.name_history,
    "station_identities": identity_groups,
    "station_daily_flow": flows.daily_flow,
    "station_flow_rank": flow_rank,
    "station_communities": communities,
    "station_rhythms": rhythm_clusters,
    "unusual_trips": unusual_trip_scores,
}


def publish_analysis(warehouse: Warehouse, name: str) -> None:
    """Run one of `ANALYSES` on all stored trips and overwrite the table of the same name."""
    with warehouse.draft() as draft:
        draft.overwrite(Table(name), ANALYSES[name](draft.read(TRIPS)))
