"""Station location estimates and nearest-station search for off-dock trip starts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import (
    EARTH_RADIUS_M,
    cartesian_m,
    distance_m,
    is_valid_position,
)
from spokehouse.operators.running import with_running_totals
from spokehouse.runtime import checkpoint

_AXES = ("x", "y", "z")

# Points are bucketed into grid cells about 22 m square, within `_CELL_RADIUS_M` of the cell centre.
_CELL_DEGREES = 0.0002
_CELL_RADIUS_M = math.ceil(EARTH_RADIUS_M * math.radians(_CELL_DEGREES) / math.sqrt(2))
_CELL_COLUMNS = ["patch_lat", "patch_lng"]


def count_start_positions(trips: DataFrame) -> DataFrame:
    """Count trips by valid start position and `station_name`, which is null for off-dock starts."""
    lat, lng = F.col("start_lat"), F.col("start_lng")
    station_name = F.col("start_station_name").alias("station_name")
    return (
        trips.filter(is_valid_position(lat, lng))
        .groupBy(station_name, lat.alias("lat"), lng.alias("lng"))
        .agg(F.count("*").alias("trips"))
    )


def station_locations(positions: DataFrame) -> DataFrame:
    """Compute each station's exact median latitude and longitude (lower median for even counts).

    GPS outliers would distort a mean. A busy station may report any number of distinct positions,
    so the medians use range-partitioned running totals to avoid processing a station in one task.
    """
    coordinate_counts = (
        positions.filter(F.col("station_name").isNotNull())
        .unpivot(["station_name", "trips"], ["lat", "lng"], "axis", "degrees")
        .groupBy("station_name", "axis", "degrees")
        .agg(F.sum("trips").alias("trips"))
    )
    medians = [
        F.min(F.when(F.col("axis") == axis, F.col("degrees"))).alias(f"station_{axis}")
        for axis in ("lat", "lng")
    ]
    return (
        with_running_totals(
            coordinate_counts, ["station_name", "axis"], ["degrees"], "trips"
        )
        .filter(F.col("running_weight") * 2 >= F.col("group_weight"))
        .groupBy("station_name")
        .agg(*medians)
    )


def with_nearest_station(
    points: DataFrame, stations: DataFrame, reach_m: float
) -> DataFrame:
    """Add the nearest station's `station_name` and `distance_m` to distinct `points`.

    Both are null if no station is within `reach_m`. Distances are compared to the micrometre, and
    ties are broken by station name.

    The search is exact and runs in two stages to avoid a cross join of points and stations in dense
    areas. It first finds candidate stations for each occupied grid cell, usually one or two, then
    computes each point's distance to those candidates only.
    """
    unique_locations = stations.groupBy("station_lat", "station_lng").agg(
        F.min("station_name").alias("station_name")
    )
    coordinates = F.col("lat"), F.col("lng")
    cell_indexes = [F.floor(degrees / _CELL_DEGREES) for degrees in coordinates]
    cell_points = points.withColumns(
        dict(zip(_CELL_COLUMNS, cell_indexes, strict=True))
    )
    distance = F.col("distance_m")
    candidate = F.struct(F.floor(distance * 1e6 + 0.5), "station_name", distance)
    return (
        cell_points.join(
            _find_candidate_stations(
                cell_points.select(*_CELL_COLUMNS).distinct(), unique_locations, reach_m
            ),
            _CELL_COLUMNS,
            "left",
        )
        .withColumn("distance_m", _distance_to_station(*coordinates))
        .groupBy(*points.columns)
        .agg(F.min(F.when(distance <= reach_m, candidate)).alias("nearest"))
        .select(*points.columns, "nearest.station_name", "nearest.distance_m")
    )


def off_dock_starts(trips: DataFrame, reach_m: float = 500.0) -> DataFrame:
    """Count trips with no start station by nearest station (null if none is within `reach_m`)."""
    positions = checkpoint(count_start_positions(trips))
    off_dock = positions.filter(F.col("station_name").isNull()).drop("station_name")
    total_distance = F.sum(F.col("distance_m") * F.col("trips"))
    return (
        with_nearest_station(off_dock, station_locations(positions), reach_m)
        .groupBy("station_name")
        .agg(
            F.sum("trips").alias("trips"),
            (total_distance / F.sum("trips")).alias("avg_distance_m"),
        )
    )


def _find_candidate_stations(
    cells: DataFrame, stations: DataFrame, reach_m: float
) -> DataFrame:
    """For each cell, find the stations that could be nearest to a point in it, within `reach_m`.

    Stations are indexed in a 3D grid of cubes and replicated to neighbouring cubes. A chord is
    never longer than its arc, so joining on a cell's own cube finds all stations in range, anywhere
    on the globe. Stations more than two cell radii farther from the centre than the closest one are
    pruned: by the triangle inequality, they cannot be nearest to any point in the cell.
    """
    edge_m = reach_m + _CELL_RADIUS_M
    centre = [(F.col(name) + 0.5) * _CELL_DEGREES for name in _CELL_COLUMNS]
    return (
        cells.withColumns(_grid_cell(*centre, edge_m))
        .join(_explode_neighbour_cubes(stations, edge_m), list(_AXES))
        .withColumn("from_centre", _distance_to_station(*centre))
        .filter(F.col("from_centre") <= edge_m)
        .withColumn(
            "least", F.min("from_centre").over(Window.partitionBy(*_CELL_COLUMNS))
        )
        .filter(F.col("from_centre") <= F.col("least") + 2 * _CELL_RADIUS_M)
        .select(*_CELL_COLUMNS, *stations.columns)
    )


def _explode_neighbour_cubes(stations: DataFrame, edge_m: float) -> DataFrame:
    """Replicate each station across its own cube and the 26 neighbouring cubes."""
    for axis, index in _grid_cell(
        F.col("station_lat"), F.col("station_lng"), edge_m
    ).items():
        stations = stations.withColumn(
            axis, F.explode(F.sequence(index - 1, index + 1))
        )
    return stations


def _grid_cell(lat: Column, lng: Column, edge_m: float) -> dict[str, Column]:
    indexes = [F.floor(metres / edge_m) for metres in cartesian_m(lat, lng)]
    return dict(zip(_AXES, indexes, strict=True))


def _distance_to_station(lat: Column, lng: Column) -> Column:
    return distance_m(lat, lng, F.col("station_lat"), F.col("station_lng"))
