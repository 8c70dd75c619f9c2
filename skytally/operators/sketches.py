"""Approximate aggregates from fixed-size sketches, for low-latency dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import utc_date
from skytally.functions.measures import flight_count
from skytally.operators.cleaning import filter_airborne, filter_timestamped
from skytally.operators.frames import with_partition_salt
from skytally.schemas import FEATURES

# HyperLogLog with 2^14 registers takes at most 8 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1/accuracy.
_PERCENTILE_ACCURACY = 2000
PERCENT_LEVELS = (1, 25, 50, 75, 99)

# One task merges a zone's percentile sketches, so a large scan must not produce one per split.
_MAX_SUMMARIES = 10_000


def _aircraft_sketch() -> Column:
    # Hash first because the sketch ignores empty strings, which must count as an address.
    return F.hll_sketch_agg(F.xxhash64("icao24"), _REGISTER_BITS).alias("sketch")


def approx_unique_aircraft(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country and region, merging those sketches for subtotals."""
    dimensions = ("origin_country", "geographic_region")
    return (
        filter_airborne(cleaned)
        .groupBy(*dimensions)
        .agg(flight_count(), _aircraft_sketch())
        .cube(*dimensions)
        .agg(
            F.sum("flight_count").alias("flight_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_aircraft"),
        )
    )


def daily_aircraft_sketches(cleaned: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of aircraft per region and day."""
    return (
        filter_timestamped(filter_airborne(cleaned))
        .groupBy("geographic_region", utc_date("time_position").alias("event_date"))
        .agg(flight_count(), _aircraft_sketch())
    )


def rolling_aircraft(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct aircraft per region, daily and over the trailing ``days`` calendar days."""
    rolling_window = (
        Window.partitionBy("geographic_region")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "geographic_region",
        "event_date",
        "flight_count",
        F.hll_sketch_estimate("sketch").alias("aircraft_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            f"aircraft_{days}d"
        ),
    )


def approx_feature_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate percentiles of speed, altitude and vertical rate per altitude zone."""
    probabilities = [level / 100 for level in PERCENT_LEVELS]
    summaries = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("value_count"),
            F.percentile_approx(feature, probabilities, _PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
        for feature in FEATURES
    ]
    return (
        filter_airborne(cleaned)
        .select("altitude_zone", *FEATURES)
        .coalesce(_MAX_SUMMARIES)
        .groupBy("altitude_zone")
        .agg(F.array(summaries).alias("summaries"))
        .select("altitude_zone", F.inline("summaries"))
        .select("*", F.posexplode("values").alias("position", "approx_value"))
        .withColumn("percent_level", F.get(F.lit(list(PERCENT_LEVELS)), "position"))
        .select(
            "altitude_zone", "feature", "percent_level", "value_count", "approx_value"
        )
    )


def approx_heavy_hitters(
    df: DataFrame,
    columns: tuple[str, ...] = ("icao24", "callsign"),
    min_support: float = 0.005,
) -> DataFrame:
    """Find values that make up at least ``min_support`` of a column, using a Misra-Gries sketch.

    The frequency error is under a tenth of ``min_support``, and the threshold is lowered by that
    margin to avoid false negatives. Sketches are merged in two stages, never all in one task.
    """
    error_margin = min_support / 10
    max_items_tracked = int(3.5 / error_margin)
    top_k = int(2 / min_support)
    salted_values = with_partition_salt(
        df.unpivot([], columns, "column_name", "value").dropna()
    )
    partial_sketches = salted_values.groupBy("column_name", "branch").agg(
        F.count("*").alias("total_count"),
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("total_count").alias("total_count"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketches.select(
        "column_name", top_items.alias("heavy_value", "approx_count"), "total_count"
    ).filter(
        F.col("approx_count") >= F.col("total_count") * (min_support - error_margin)
    )
