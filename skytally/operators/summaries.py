"""Summaries of the raw table: per aircraft, per event date and per load path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import utc_date
from skytally.operators.cleaning import filter_timestamped
from skytally.operators.frames import aggregate_by_key
from skytally.schemas import LONG, REPORT_KEY, STRING, TIMESTAMP, struct

SIGHTINGS = struct(
    icao24=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    report_count=LONG,
    airborne_count=LONG,
    named=struct(
        time_position=TIMESTAMP, ingestion_timestamp=TIMESTAMP, callsign=STRING
    ),
)


def to_sighting_summaries(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each report to a single-sighting summary for :func:`combine_sightings`.

    ``named`` stores a callsign with its timestamps, so late data cannot overwrite a newer one.
    """
    callsign_sql = (
        "if(callsign != '', struct(time_position, ingestion_timestamp, callsign), NULL)"
    )
    return (
        filter_timestamped(raw)
        .filter("icao24 IS NOT NULL")
        .selectExpr(
            *extra_cols,
            "icao24",
            "time_position AS first_seen",
            "time_position AS last_seen",
            "1 AS report_count",
            "if(NOT on_ground, 1, 0) AS airborne_count",
            f"{callsign_sql} AS named",
        )
    )


def combine_sightings(summaries: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge summaries into one row per aircraft and ``extra_keys``. Merge order does not matter."""
    return aggregate_by_key(
        summaries,
        ["icao24", *extra_keys],
        first_seen="min",
        last_seen="max",
        report_count="sum",
        airborne_count="sum",
        named="max",
    )


def event_date_inventory(raw: DataFrame) -> DataFrame:
    """Summarise the raw table per event date. Rows with no event time fall under a null date."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(utc_date("time_position").alias("event_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("icao24").alias("aircraft_count"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )


def load_path_contributions(df: DataFrame, load_paths: Sequence[str]) -> DataFrame:
    """Count rows and distinct reports per ``load_path``, and the reports exclusive to each."""
    counts_by_path = F.array(
        [F.count_if(F.col("load_path") == path) for path in load_paths]
    )
    has_report_key = F.expr("icao24 IS NOT NULL AND time_position IS NOT NULL")
    return (
        df.groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("all_rows"), counts_by_path.alias("rows_by_path"))
        .select("*", F.posexplode("rows_by_path").alias("path", "rows"))
        .filter("rows > 0")
        .groupBy(F.get(F.lit(list(load_paths)), "path").alias("load_path"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(has_report_key).alias("report_count"),
            F.count_if(has_report_key & F.expr("rows = all_rows")).alias(
                "exclusive_count"
            ),
        )
    )
