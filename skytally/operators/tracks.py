"""Aircraft track analytics, built from the latest version of each position report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, period_start, seconds_between
from skytally.functions.geo import degree_cell, distance_m
from skytally.functions.labels import geographic_region
from skytally.functions.measures import round_half_up, unique_aircraft
from skytally.operators import sequences
from skytally.operators.cleaning import filter_timestamped, filter_valid_reports
from skytally.operators.frames import broadcast_if_small
from skytally.operators.sequences import Measure
from skytally.operators.versions import latest_versions

# A longer reporting gap splits a track, and a higher speed is implausible for this feed.
MAX_GAP_SECONDS = 1800
MAX_SPEED_MS = 1000.0

# Transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def track_points(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per aircraft and timestamp, with its position and ``columns``."""
    return latest_versions(
        filter_timestamped(filter_valid_reports(raw)),
        ["longitude", "latitude", *columns],
    )


def points_with_ground_flag(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the track points with a non-null ``on_ground`` flag."""
    return track_points(raw, "on_ground", *columns).filter("on_ground IS NOT NULL")


def gap(earlier: str = "previous", later: str = "current") -> Column:
    """Return the time between two track points, in seconds."""
    return seconds_between(f"{earlier}.time_position", f"{later}.time_position")


def track_steps(points: DataFrame) -> DataFrame:
    return sequences.steps(points, "icao24", ["time_position"])


def track_runs(
    points: DataFrame, run_condition: Column, *measures: Measure
) -> DataFrame:
    return sequences.find_runs(
        points, "icao24", ["time_position"], run_condition, measures
    )


def _is_unchanged_within_gap(column: str, max_gap_seconds: int) -> Column:
    """Check that consecutive points match on ``column`` and are within ``max_gap_seconds``."""
    return F.expr(f"previous.{column} = current.{column}") & (gap() <= max_gap_seconds)


def flight_legs(raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per airborne leg. A ground point or a long reporting gap ends a leg."""
    callsign_expr = (
        "if(row.callsign != '', struct(row.time_position, row.callsign), NULL)"
    )
    segments = track_runs(
        points_with_ground_flag(raw, "baro_altitude", "callsign"),
        _is_unchanged_within_gap("on_ground", max_gap_seconds),
        Measure("metres", "sum", "0D", of_step=distance_m("previous", "current")),
        Measure("max_altitude_m", "max", "row.baro_altitude"),
        Measure("first_named", "min", callsign_expr),
    )
    return segments.filter("NOT first.on_ground").select(
        "icao24",
        F.expr("first.time_position AS leg_start"),
        F.expr("last.time_position AS leg_end"),
        F.expr("row_count AS point_count"),
        round_half_up("metres / 1000", 3).alias("distance_km"),
        "max_altitude_m",
        "first_named.callsign",
    )


def leg_routes(raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Aggregate trips between one-degree cells, using only legs tracked from takeoff to landing."""
    # An adjacent point within the max gap but outside the airborne segment must be on the ground.
    return (
        track_runs(
            points_with_ground_flag(raw),
            _is_unchanged_within_gap("on_ground", max_gap_seconds),
        )
        .filter("NOT first.on_ground")
        .filter(gap("before", "first") <= max_gap_seconds)
        .filter(gap("last", "after") <= max_gap_seconds)
        .groupBy(
            degree_cell("before.longitude").alias("from_lon"),
            degree_cell("before.latitude").alias("from_lat"),
            degree_cell("after.longitude").alias("to_lon"),
            degree_cell("after.latitude").alias("to_lat"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            unique_aircraft(),
            (F.avg(gap("before", "after")) / 60).alias("avg_minutes"),
        )
    )


def region_transitions(
    raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Count region crossings between consecutive track points, by origin and destination."""
    region = geographic_region().alias("region")
    return (
        track_steps(track_points(raw).select("icao24", "time_position", region))
        .filter("previous.region != current.region")
        .filter(gap() <= max_gap_seconds)
        .groupBy(
            F.expr("previous.region AS from_region"),
            F.expr("current.region AS to_region"),
        )
        .agg(F.count("*").alias("crossing_count"), unique_aircraft())
    )


def takeoffs_and_landings(raw: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Return ``on_ground`` transitions, with the ground position and the airborne callsign."""
    return (
        track_steps(points_with_ground_flag(raw, "callsign"))
        .filter("previous.on_ground != current.on_ground")
        .filter(gap() <= max_gap_seconds)
        .selectExpr(
            "icao24",
            "current.time_position AS event_time",
            "previous.time_position AS previous_time",
            "if(previous.on_ground, 'TAKEOFF', 'LANDING') AS movement",
            "if(previous.on_ground, previous, current).longitude AS longitude",
            "if(previous.on_ground, previous, current).latitude AS latitude",
            "if(previous.on_ground, current, previous).callsign AS callsign",
        )
    )


def airfield_activity(raw: DataFrame) -> DataFrame:
    """Count takeoffs and landings per one-degree cell and find its peak hour (earliest on ties)."""
    return (
        takeoffs_and_landings(raw)
        .groupBy(
            degree_cell("longitude").alias("cell_lon"),
            degree_cell("latitude").alias("cell_lat"),
            period_start("event_time", SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(
            F.expr("count(*) AS movements"),
            F.expr("count_if(movement = 'TAKEOFF') AS takeoffs"),
        )
        .groupBy("cell_lon", "cell_lat")
        .agg(
            F.expr("sum(takeoffs) AS takeoffs"),
            F.expr("sum(movements - takeoffs) AS landings"),
            F.expr("max(movements) AS peak_movements"),
            F.expr("min_by(hour, struct(-movements, hour)) AS peak_start"),
        )
    )


def coverage_gaps(
    raw: DataFrame,
    gap_threshold_seconds: int = 120,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Find the one-degree cells where airborne aircraft temporarily drop out of the feed.

    Report counts understate the traffic in these cells.
    """
    is_gap = f"seconds > {gap_threshold_seconds}"
    return (
        track_steps(points_with_ground_flag(raw))
        .withColumn("seconds", gap())
        .filter(
            f"NOT previous.on_ground AND NOT current.on_ground AND seconds <= {max_gap_seconds}"
        )
        .groupBy(
            degree_cell("previous.longitude").alias("cell_lon"),
            degree_cell("previous.latitude").alias("cell_lat"),
        )
        .agg(
            F.expr("count(*) AS step_count"),
            F.expr(f"count_if({is_gap}) AS gap_count"),
            F.expr(
                f"sum(seconds) FILTER (WHERE {is_gap}) / sum(seconds) AS silent_share"
            ),
            F.expr("max(seconds) AS longest_gap_seconds"),
        )
        .filter("gap_count > 0")
    )


def position_jumps(raw: DataFrame, max_speed_ms: float = MAX_SPEED_MS) -> DataFrame:
    """Find aircraft with impossible implied speeds, from bad fixes or a shared ICAO address."""
    is_jump = f"speed > {max_speed_ms}"
    return (
        track_steps(track_points(raw))
        .withColumn("speed", distance_m("previous", "current") / gap())
        .groupBy("icao24")
        .agg(
            F.expr("count(*) AS step_count"),
            F.expr(f"count_if({is_jump}) AS jump_count"),
            F.expr("max(speed) AS max_speed_ms"),
            F.expr(
                f"min(current.time_position) FILTER (WHERE {is_jump}) AS first_jump"
            ),
        )
        .filter("jump_count > 0")
    )


def emergency_squawk_episodes(
    raw: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find periods in which an aircraft kept sending one emergency code, regardless of position."""
    emergency_aircraft = (
        raw.filter(F.col("squawk").isin(*EMERGENCY_SQUAWKS)).select("icao24").distinct()
    )
    latest_squawks = (
        filter_timestamped(raw)
        .filter("squawk != ''")
        .join(broadcast_if_small(emergency_aircraft), "icao24", "semi")
        .groupBy("time_position", "icao24")
        .agg(F.expr("max(struct(ingestion_timestamp, squawk)).squawk AS squawk"))
    )
    return (
        track_runs(latest_squawks, _is_unchanged_within_gap("squawk", max_gap_seconds))
        .filter(F.col("first.squawk").isin(*EMERGENCY_SQUAWKS))
        .selectExpr(
            "icao24",
            "first.time_position AS started_at",
            "last.time_position AS ended_at",
            "first.squawk",
            "row_count AS report_count",
        )
    )
