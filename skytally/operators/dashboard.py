"""Datasets behind the dashboard's map, charts and filters. Each takes the cleaned table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import KMH_PER_MS, flight_count, total, unique_aircraft
from skytally.operators.cleaning import filter_airborne, is_airborne, filter_timestamped
from skytally.operators.sampling import stratified_sample
from skytally.operators.versions import version
from skytally.schemas import REPORT_KEY

MAP_COLUMNS = (
    "callsign",
    "origin_country",
    "time_position",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
)
CUBE_DIMENSIONS = (
    "origin_country",
    "geographic_region",
    "altitude_zone",
    "hour_of_day",
)


def latest_aircraft_states(
    cleaned: DataFrame, columns: Sequence[str] = MAP_COLUMNS
) -> DataFrame:
    """Return each aircraft's latest report, with its ``is_active`` flag and total ``report_count``.

    This is a plain aggregation, so it also runs on a stream, with one row of state per aircraft.
    """
    report = version([*columns, "on_ground", "velocity"])
    return (
        filter_timestamped(cleaned)
        .withColumn("is_active", F.coalesce(is_airborne(), F.lit(False)))
        .groupBy("icao24")
        .agg(
            F.expr(
                f"max(struct(time_position, {report} AS report, is_active)) AS last"
            ),
            F.expr("count(*) AS report_count"),
        )
        .selectExpr("*", "last.*", "last.report.*")
        .selectExpr("icao24", *columns, "is_active", "report_count")
    )


def active_positions(cleaned: DataFrame) -> DataFrame:
    """Return the latest position of each aircraft that was last seen airborne."""
    return (
        latest_aircraft_states(cleaned)
        .filter("is_active")
        .select("icao24", *MAP_COLUMNS)
    )


def region_counts(cleaned: DataFrame) -> DataFrame:
    """Count airborne reports per region."""
    return filter_airborne(cleaned).groupBy("geographic_region").agg(flight_count())


def _partial_speed_aggregates() -> list[Column]:
    """Return partial aggregates that roll up to the count and mean speed at any coarser grain."""
    return [
        flight_count(),
        F.sum("velocity").alias("speed_sum"),
        F.count("velocity").alias("speed_count"),
    ]


def _mean_speed_kmh() -> Column:
    return F.expr(
        f"try_divide(sum(speed_sum), sum(speed_count)) * {KMH_PER_MS} AS avg_speed_kmh"
    )


def weekday_hour_heatmap(cleaned: DataFrame) -> DataFrame:
    """Aggregate traffic for each of the 168 hours of the week, including hours with no traffic."""
    slot_cols = ("day_of_week", "hour_of_day")
    reports = (
        filter_timestamped(filter_airborne(cleaned))
        .groupBy(*slot_cols, *REPORT_KEY)
        .agg(*_partial_speed_aggregates())
    )
    all_slots = cleaned.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "id div 24 + 1 AS day_of_week", "id % 24 AS hour_of_day"
    )
    return (
        reports.unionByName(all_slots, allowMissingColumns=True)
        .groupBy(*slot_cols)
        .agg(
            total("flight_count").alias("flight_count"),
            F.count("time_position").alias("distinct_reports"),
            unique_aircraft(),
            _mean_speed_kmh(),
        )
    )


def traffic_cube(cleaned: DataFrame) -> DataFrame:
    """Aggregate traffic for every combination of the four filter dimensions.

    ``totalled`` is the grouping ID, which distinguishes subtotals from real nulls. It has a bit set
    for each rolled-up dimension, the first being the most significant. Reports are pre-aggregated
    per aircraft before the cube expands each row into sixteen.
    """
    return (
        filter_airborne(cleaned)
        .groupBy(*CUBE_DIMENSIONS, "icao24")
        .agg(*_partial_speed_aggregates())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("flight_count").alias("flight_count"),
            unique_aircraft(),
            _mean_speed_kmh(),
        )
        .select(
            "totalled",
            *CUBE_DIMENSIONS,
            "flight_count",
            "unique_aircraft",
            "avg_speed_kmh",
        )
    )


def scatter_sample(
    cleaned: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample reports equally from each altitude zone and speed category, so rare strata stay visible.

    If a ``row_id`` column distinguishes duplicate rows, the sample is drawn without shuffling them.
    """
    strata = ("altitude_zone", "speed_category")
    plot_cols = ("icao24", "time_position", "velocity", "baro_altitude")
    id_cols = [name for name in cleaned.columns if name == "row_id"]
    reports = filter_airborne(cleaned).filter(
        "velocity IS NOT NULL AND baro_altitude IS NOT NULL"
    )
    candidates = reports.select(*strata, *plot_cols, *id_cols)
    sample = stratified_sample(
        candidates, strata, per_stratum, seed, distinct=bool(id_cols)
    )
    return sample.select(*strata, "stratum_size", *plot_cols)
