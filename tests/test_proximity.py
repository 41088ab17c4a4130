"""Tests comparing the nearest-station search with a brute-force search over all pairs."""

import math
import random

import pytest

from spokehouse.functions.geo import EARTH_RADIUS_M
from spokehouse.operators.proximity import with_nearest_station, off_dock_starts
from spokehouse.runtime import create_literal_df
from tests.builders import make_trip, make_trips_df
from tests.comparison import assert_rows


def great_circle_distance_m(a, b):
    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


@pytest.mark.parametrize(
    ("lats", "lngs"),
    [
        ((46.4, 46.402), (-33.702, -33.7)),
        ((46.3, 46.4), (-33.8, -33.7)),
        ((-0.03, 0.03), (179.97, 180.03)),
        ((89.97, 90), (-180, 180)),
    ],
    ids=["crowded", "sparse", "antimeridian", "pole"],
)
def test_nearest_station_matches_brute_force(spark, lats, lngs):
    rng = random.Random(5)
    locations = [
        (rng.uniform(*lats), (rng.uniform(*lngs) + 180) % 360 - 180)
        for _ in range(1560)
    ]
    stations = {f"s{n}": location for n, location in enumerate(locations[:60])}
    points = locations[60:]
    expected = []
    for point in points:
        distance, name = min(
            (great_circle_distance_m(point, location), name)
            for name, location in stations.items()
        )
        expected.append((*point, name if distance <= 500 else None))

    schema = "station_name string, station_lat double, station_lng double"
    result_df = with_nearest_station(
        create_literal_df(spark, points, "lat double, lng double"),
        create_literal_df(
            spark, [(name, *location) for name, location in stations.items()], schema
        ),
        reach_m=500,
    )
    assert_rows(result_df.drop("distance_m"), expected)


def test_off_dock_starts_uses_lower_median_location_and_breaks_ties_by_name(spark):
    starts = [
        ("B", "-33.699"),
        ("A", "-33.701"),
        ("A", "-30.0"),
        ("", "-33.7"),
        (None, "-33.7"),
    ]
    starts += [(None, "-33.8"), (None, "0"), (None, "190")]
    rows = [
        make_trip(start_station_name=name, start_lat="46.4", start_lng=lng)
        for name, lng in starts
    ]
    actual = {
        name: metrics
        for name, *metrics in off_dock_starts(make_trips_df(spark, rows)).collect()
    }
    distance = pytest.approx(great_circle_distance_m((46.4, -33.7), (46.4, -33.701)))
    assert actual == {"A": [2, distance], None: [1, None]}
