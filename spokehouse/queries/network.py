"""Station graph queries: entity resolution, flow rank and community detection."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.network.communities import communities
from spokehouse.network.flow_rank import flow_rank
from spokehouse.network.identity import identity_groups
from spokehouse.queries.stations import VISITS_SQL
from spokehouse.queries.trips import read_trips


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station names connected by shared IDs, so a renamed station is counted once."""
    return identity_groups(read_trips(spark, data_dir))


STATION_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT station_name, station_id, count(*) FILTER (is_start) AS starts
        FROM {VISITS_SQL} GROUP BY ALL),
    reach(station_name, other) AS (
        SELECT station_name, station_name FROM links
        UNION
        SELECT reach.station_name, far.station_name
        FROM reach JOIN links near ON near.station_name = reach.other
                   JOIN links far ON far.station_id = near.station_id),
    named AS (SELECT station_name, min(other) AS group_name FROM reach GROUP BY ALL)
    SELECT * FROM named JOIN (
        SELECT group_name, count(DISTINCT station_name) AS group_names,
               count(DISTINCT station_id) AS group_ids, sum(starts)::BIGINT AS group_trip_starts
        FROM named JOIN links USING (station_name) GROUP BY ALL) USING (group_name)"""


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank-style centrality in the trip flow graph."""
    return flow_rank(read_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service areas within which most trips start and end."""
    return communities(read_trips(spark, data_dir))
