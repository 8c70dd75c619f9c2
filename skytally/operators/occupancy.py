"""Congestion measured by flight time, which unlike report counts is independent of polling rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, period_number
from skytally.functions.labels import geographic_region
from skytally.functions.measures import unique_aircraft
from skytally.operators import tracks
from skytally.operators.frames import checkpointed

_REGION_HOUR_KEYS = ["geographic_region", "hour"]
_MICROS_PER_SECOND = 1_000_000


def _build_occupancy_intervals(raw: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Split airborne track steps by hour, with ``enters`` and ``leaves`` in epoch microseconds."""
    region = geographic_region().alias("region")
    points = tracks.points_with_ground_flag(raw).select(
        "icao24", "time_position", "on_ground", region
    )
    hour_bounds = (
        period_number(f"{point}.time_position", SECONDS_PER_HOUR)
        for point in ("previous", "current")
    )
    return (
        tracks.track_steps(points)
        .filter("NOT previous.on_ground AND NOT current.on_ground")
        .filter(tracks.gap() <= max_gap_seconds)
        .withColumn("hour", F.explode(F.sequence(*hour_bounds)))
        .selectExpr(
            "icao24",
            "previous.region AS geographic_region",
            "hour",
            f"greatest(unix_micros(previous.time_position), hour * {SECONDS_PER_HOUR * _MICROS_PER_SECOND}) AS enters",
            f"least(unix_micros(current.time_position), (hour + 1) * {SECONDS_PER_HOUR * _MICROS_PER_SECOND}) AS leaves",
        )
        .filter("enters < leaves")
    )


def _compute_peak_occupancy(intervals: DataFrame) -> DataFrame:
    """Find peak occupancy from a running sum of net changes, within and then across minutes."""
    changes = (
        intervals.selectExpr(
            *_REGION_HOUR_KEYS, "stack(2, enters, 1, leaves, -1) AS (instant, change)"
        )
        .groupBy(*_REGION_HOUR_KEYS, "instant")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("minute", F.expr(f"instant div {60 * _MICROS_PER_SECOND}"))
    )
    minute_window = Window.partitionBy(*_REGION_HOUR_KEYS, "minute").orderBy("instant")
    peak = F.expr("max(struct(level, -instant AS earliness)) AS peak")
    minute_peaks = (
        changes.withColumn("level", F.sum("change").over(minute_window))
        .groupBy(*_REGION_HOUR_KEYS, "minute")
        .agg(F.sum("change").alias("change"), peak)
    )
    start_level = F.sum("change").over(
        Window.partitionBy(*_REGION_HOUR_KEYS).orderBy("minute")
    ) - F.col("change")
    peak_level = start_level + F.col("peak.level")
    peak_time = -F.col("peak.earliness")
    return (
        minute_peaks.withColumns({"level": peak_level, "instant": peak_time})
        .groupBy(_REGION_HOUR_KEYS)
        .agg(peak)
    )


def airspace_occupancy(
    raw: DataFrame, max_gap_seconds: int = tracks.MAX_GAP_SECONDS
) -> DataFrame:
    """Compute flight time, distinct aircraft and peak concurrent aircraft per region and hour.

    The time between consecutive points of a leg is attributed to the earlier point's region.
    """
    intervals = checkpointed(_build_occupancy_intervals(raw, max_gap_seconds))
    flight_seconds = F.expr(
        f"sum(leaves - enters) / {_MICROS_PER_SECOND} AS flight_seconds"
    )
    return (
        intervals.groupBy(_REGION_HOUR_KEYS)
        .agg(flight_seconds, unique_aircraft())
        .join(_compute_peak_occupancy(intervals), _REGION_HOUR_KEYS)
        .selectExpr(
            "geographic_region",
            f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS hour_start",
            "flight_seconds",
            "unique_aircraft",
            "peak.level AS peak_aircraft",
            "timestamp_micros(-peak.earliness) AS peak_time",
        )
    )
