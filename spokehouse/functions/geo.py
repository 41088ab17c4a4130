"""Positions and distances on a spherical Earth. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.runtime import built_once

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Check that both coordinates are in range and nonzero. Devices report 0 without a GPS fix."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & (lat != 0) & (lng != 0)


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


@built_once
def trip_distance_m() -> Column:
    """Return a trip's start-to-end great-circle distance, or null if either position is invalid."""
    start = F.col("start_lat"), F.col("start_lng")
    end = F.col("end_lat"), F.col("end_lng")
    return F.when(
        is_valid_position(*start) & is_valid_position(*end), distance_m(*start, *end)
    )


def cartesian_m(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y, z in metres, continuous at the poles and the antimeridian."""
    lat, lng = F.radians(lat), F.radians(lng)
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return xy_radius * F.cos(lng), xy_radius * F.sin(lng), EARTH_RADIUS_M * F.sin(lat)
