"""Unit conversion, rounding and the aggregates that most reports share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_MS = 3.6


def round_half_up(value: str, decimals: int = 0) -> Column:
    """Round ``value`` to ``decimals`` places, with ties rounded away from zero.

    Uses floating-point arithmetic, because the built-in allocates a BigDecimal for every row.
    """
    scaled = f"abs({value}) * 1e{decimals}"
    rounded = f"rint({scaled}) + int({scaled} - rint({scaled}) = 0.5)"
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(f"signum({value}) * ({rounded}) / 1e{decimals} + 0")


def to_kmh(speed_ms: str) -> Column:
    """Convert a speed from m/s to km/h, rounded to one decimal place."""
    return round_half_up(f"{speed_ms} * {KMH_PER_MS}", 1)


def flight_count() -> Column:
    """Count position reports. For reporting purposes, each one counts as a flight."""
    return F.expr("count(*) AS flight_count")


def unique_aircraft() -> Column:
    return F.expr("count(DISTINCT icao24) AS unique_aircraft")


def avg_speed_kmh() -> Column:
    return to_kmh("avg(velocity)").alias("avg_speed_kmh")


def avg_altitude_m() -> Column:
    return round_half_up("avg(baro_altitude)").alias("avg_altitude_m")


def total(value: str, where: str = "true") -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    return F.expr(f"coalesce(sum({value}) FILTER (WHERE {where}), 0)")
