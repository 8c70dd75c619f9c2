"""Distances on a spherical earth. A *point* is a struct with ``longitude`` and ``latitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.sql_text import array_sql

EARTH_RADIUS_M = 6_371_000


def distance_m(a: str, b: str) -> Column:
    """Return the great-circle (haversine) distance between two points, in metres."""
    lat_term = f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)"
    lon_term = f"pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {lon_term}"
    return F.expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))")


def degree_cell(degrees: str) -> Column:
    """Return the one-degree grid cell index of a longitude or latitude."""
    return F.expr(f"int(floor({degrees}))")


def to_cartesian(point: str) -> Column:
    """Convert a point to earth-centred ``[x, y, z]`` in metres, avoiding longitude wraparound."""
    lon = f"radians({point}.longitude)"
    lat = f"radians({point}.latitude)"
    axes = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
    return F.expr(array_sql(f"{EARTH_RADIUS_M} * {axis}" for axis in axes))


def from_cartesian(x: str, y: str, z: str) -> Column:
    """Convert an earth-centred vector of any length to a longitude/latitude point."""
    return F.expr(
        f"struct(degrees(atan2({y}, {x})) AS longitude,"
        f" degrees(atan2({z}, hypot({x}, {y}))) AS latitude)"
    )
