"""Flight sessions: each aircraft's airborne reports, split on inactivity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import period_number, seconds_between
from skytally.operators.frames import aggregate_by_key
from skytally.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct

SESSION = struct(
    icao24=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    report_count=LONG,
    max_altitude_m=DOUBLE,
)


def _merge_spans(spans: DataFrame, session_key: Column) -> DataFrame:
    return aggregate_by_key(
        spans.withColumn("together", session_key),
        ["icao24", "together"],
        first_seen="min",
        last_seen="max",
        report_count="sum",
        max_altitude_m="max",
    ).drop("together")


def aggregate_partial_sessions(reports: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate reports into one partial session per aircraft and ``gap_seconds`` bucket.

    A bucket is too short to contain a session gap. This reduces even the busiest address to a few
    dozen rows a day, so the window in :func:`join_sessions` never sees a hot key.
    """
    report_spans = reports.selectExpr(
        "icao24",
        "time_position AS first_seen",
        "time_position AS last_seen",
        "1 AS report_count",
        "baro_altitude AS max_altitude_m",
    )
    return _merge_spans(report_spans, period_number("first_seen", gap_seconds))


def join_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge an aircraft's sessions that overlap or are at most ``gap_seconds`` apart."""
    aircraft_window = Window.partitionBy("icao24").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    inactive_seconds = seconds_between("seen_until", "first_seen")
    session_number = F.count_if(inactive_seconds > gap_seconds).over(aircraft_window)
    return _merge_spans(sessions.withColumn("seen_until", previous_end), session_number)
