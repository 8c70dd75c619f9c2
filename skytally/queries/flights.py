"""Queries for flights, routes and events reconstructed from each aircraft's track."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import corridors, encounters, occupancy, tracks
from skytally.queries.inputs import read


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per airborne leg of each aircraft."""
    return tracks.flight_legs(read(spark, data_dir))


def leg_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination."""
    return tracks.leg_routes(read(spark, data_dir))


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridors shared by many flight legs, ranked by traffic."""
    return corridors.route_corridors(read(spark, data_dir))


def airspace_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight time and peak concurrent airborne aircraft per region and hour."""
    return occupancy.airspace_occupancy(read(spark, data_dir))


def region_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft crossings between regions."""
    return tracks.region_transitions(read(spark, data_dir))


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per takeoff or landing."""
    return tracks.takeoffs_and_landings(read(spark, data_dir))


def airfield_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return takeoff and landing counts and the peak hour for each grid cell."""
    return tracks.airfield_activity(read(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where airborne aircraft drop out of the feed for minutes."""
    return tracks.coverage_gaps(read(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft whose consecutive positions imply an impossible speed."""
    return tracks.position_jumps(read(spark, data_dir))


def emergency_squawk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an aircraft sent an emergency code."""
    return tracks.emergency_squawk_episodes(read(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that were close in time, position and altitude."""
    return encounters.close_encounters(read(spark, data_dir))
