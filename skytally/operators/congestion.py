"""Airspace congestion by location and time, aggregated from airborne rows of the cleaned table.

A "flight" here is a position report, and a "route" is a (country of registration, region) pair,
because the feed has no airport data. ``operators.tracks`` reconstructs real flights and routes.
Country and region keys are heavily skewed, which map-side aggregation mitigates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import clock
from skytally.functions.geo import degree_cell
from skytally.functions.labels import congestion_level
from skytally.functions.measures import (
    avg_altitude_m,
    avg_speed_kmh,
    flight_count,
    to_kmh,
    unique_aircraft,
)
from skytally.operators.cleaning import filter_airborne, filter_timestamped


def top_countries(cleaned_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the countries of registration with the most airborne reports."""
    return (
        filter_airborne(cleaned_df)
        .groupBy("origin_country")
        .agg(
            F.count("*").alias("total_flights"),
            unique_aircraft(),
            avg_speed_kmh(),
            avg_altitude_m(),
        )
        .orderBy(F.desc("total_flights"), "origin_country")
        .limit(limit)
    )


def hourly_traffic(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate traffic by UTC hour of day. Hours without reports are omitted."""
    return (
        filter_timestamped(filter_airborne(cleaned_df))
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("total_flights"),
            F.count_distinct("origin_country").alias("countries_represented"),
            avg_speed_kmh(),
            avg_altitude_m(),
        )
        .orderBy("hour_of_day")
    )


def region_altitude_traffic(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate traffic by region and altitude zone, with each region's busiest zone first."""
    return (
        filter_airborne(cleaned_df)
        .groupBy("geographic_region", "altitude_zone")
        .agg(flight_count(), unique_aircraft(), avg_speed_kmh())
        .orderBy("geographic_region", F.desc("flight_count"), "altitude_zone")
    )


def route_congestion(cleaned_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the busiest (country, region) pairs with their congestion level."""
    return (
        filter_airborne(cleaned_df)
        .groupBy("origin_country", "geographic_region")
        .agg(flight_count(), avg_speed_kmh(), avg_altitude_m())
        .select("*", congestion_level())
        .orderBy(F.desc("flight_count"), "origin_country", "geographic_region")
        .limit(limit)
    )


def speed_distribution(cleaned_df: DataFrame) -> DataFrame:
    """Compute speed statistics per altitude zone and speed category."""
    return (
        filter_airborne(cleaned_df)
        .filter(F.isnotnull("velocity"))
        .groupBy("altitude_zone", "speed_category")
        .agg(
            flight_count(),
            to_kmh("min(velocity)").alias("min_speed_kmh"),
            to_kmh("max(velocity)").alias("max_speed_kmh"),
            avg_speed_kmh(),
        )
        .orderBy("altitude_zone", F.desc("flight_count"), "speed_category")
    )


def busiest_routes_by_hour(cleaned_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` countries per region and hour of day, with their traffic share."""
    window = Window.partitionBy("geographic_region", "hour_of_day")
    rank = F.row_number().over(window.orderBy(F.desc("flight_count"), "origin_country"))
    return (
        filter_timestamped(filter_airborne(cleaned_df))
        .groupBy("geographic_region", "hour_of_day", "origin_country")
        .agg(flight_count(), unique_aircraft())
        .select(
            "geographic_region",
            "hour_of_day",
            rank.alias("route_rank"),
            "origin_country",
            "flight_count",
            "unique_aircraft",
            F.try_divide("flight_count", F.sum("flight_count").over(window)).alias(
                "traffic_share"
            ),
            congestion_level(),
        )
        .filter(F.col("route_rank") <= top_n)
    )


def grid_congestion(cleaned_df: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """Aggregate traffic per one-degree grid cell and find its peak time slot.

    The peak is the slot with the most aircraft. Ties resolve to the earliest slot.
    """
    cell_cols = ("cell_lon", "cell_lat")
    visits_df = (
        filter_timestamped(filter_airborne(cleaned_df))
        .groupBy(
            degree_cell("longitude").alias("cell_lon"),
            degree_cell("latitude").alias("cell_lat"),
            clock.period_number("time_position", slot_seconds).alias("slot"),
            "icao24",
        )
        .agg(flight_count())
    )
    # Grouping sets aggregate each cell by slot and by aircraft in a single pass. The column
    # excluded from a grouping set is null in that set's rows.
    return (
        visits_df.groupingSets(
            [[*cell_cols, "slot"], [*cell_cols, "icao24"]], *cell_cols, "slot", "icao24"
        )
        .agg(F.expr("sum(flight_count) AS reports"), F.expr("count(*) AS visits"))
        .groupBy(*cell_cols)
        .agg(
            F.expr("sum(reports) FILTER (WHERE slot IS NOT NULL) AS flight_count"),
            F.expr("count(icao24) AS unique_aircraft"),
            F.expr(
                "min(struct(-visits, slot, visits)) FILTER (WHERE slot IS NOT NULL) AS peak"
            ),
        )
        .select(
            *cell_cols,
            "flight_count",
            "unique_aircraft",
            congestion_level(),
            F.expr("peak.visits AS peak_aircraft"),
            F.expr(f"timestamp_seconds(peak.slot * {slot_seconds}) AS peak_start"),
        )
    )


def region_traffic_trend(cleaned_df: DataFrame, surge_factor: float = 2.0) -> DataFrame:
    """Compare hourly aircraft counts per region with the preceding 24 hours.

    Hours without reports count as 0.
    """

    def rolling_aircraft_sum_sql(start_hours_ago: int, end_hours_ago: int) -> str:
        return (
            "coalesce(sum(unique_aircraft) OVER (PARTITION BY geographic_region ORDER BY hour"
            f" RANGE BETWEEN {start_hours_ago} PRECEDING AND {end_hours_ago} PRECEDING), 0)"
        )

    hour = clock.period_number("time_position", clock.SECONDS_PER_HOUR).alias("hour")
    is_surge = f"trailing_mean > 0 AND unique_aircraft > {surge_factor} * trailing_mean"
    return (
        filter_timestamped(filter_airborne(cleaned_df))
        .groupBy("geographic_region", hour)
        .agg(unique_aircraft())
        .selectExpr(
            "geographic_region",
            f"timestamp_seconds(hour * {clock.SECONDS_PER_HOUR}) AS hour_start",
            "unique_aircraft",
            f"{rolling_aircraft_sum_sql(24, 24)} AS previous_day_aircraft",
            f"{rolling_aircraft_sum_sql(24, 1)} / 24 AS trailing_mean",
        )
        .withColumn("is_surge", F.expr(is_surge))
    )
