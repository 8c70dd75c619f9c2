"""Congestion reports and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import congestion, dashboard, hotspots, sketches
from skytally.operators.cleaning import clean
from skytally.operators.frames import union_all
from skytally.plans import reporting
from skytally.plans.cleaning import rebuild_cleaned
from skytally.queries.inputs import cleaned, create_empty_warehouse, read
from skytally.sources.landed import with_row_id


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries of registration by airborne report count."""
    return congestion.top_countries(cleaned(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic by hour of day."""
    return congestion.hourly_traffic(cleaned(spark, data_dir))


def region_altitude_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic by region and altitude zone."""
    return congestion.region_altitude_traffic(cleaned(spark, data_dir))


def route_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest country-region pairs with their congestion level."""
    return congestion.route_congestion(cleaned(spark, data_dir))


def speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of airborne speed by altitude."""
    return congestion.speed_distribution(cleaned(spark, data_dir))


def _select_common_report_columns(name: str, report_df: DataFrame) -> DataFrame:
    """Select the columns common to all five reports: one or two keys, count and average speed."""
    count_col = (
        "flight_count" if "flight_count" in report_df.columns else "total_flights"
    )
    keys = [*report_df.columns[: report_df.columns.index(count_col)], "NULL"]
    return report_df.select(
        F.lit(name).alias("report"),
        "row_position",
        F.expr(f"string({keys[0]}) AS first_key"),
        F.expr(f"string({keys[1]}) AS second_key"),
        F.col(count_col).alias("flight_count"),
        "avg_speed_kmh",
    )


def congestion_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five congestion reports to CSV and return the rows read back from the files."""
    warehouse = create_empty_warehouse(spark)
    rebuild_cleaned(warehouse, read(spark, data_dir))
    exports = reporting.export_congestion_reports(warehouse)
    return union_all(
        [_select_common_report_columns(name, df) for name, df in exports.items()]
    )


def busiest_routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest countries per region and hour of day."""
    return congestion.busiest_routes_by_hour(cleaned(spark, data_dir))


def grid_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion on a one-degree grid, with each cell's peak 15-minute window."""
    return congestion.grid_congestion(cleaned(spark, data_dir))


def region_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly aircraft counts per region with the preceding day and flag surges."""
    return congestion.region_traffic_trend(cleaned(spark, data_dir))


def congestion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent high-traffic grid cells."""
    return hotspots.congestion_hotspots(cleaned(spark, data_dir))


def _materialize_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reporting.refresh_dataset(
        create_empty_warehouse(spark), name, cleaned(spark, data_dir)
    )


def active_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each aircraft last seen airborne, for the dashboard map."""
    return _materialize_dataset(spark, data_dir, "active_positions")


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne reports per region for the dashboard."""
    return _materialize_dataset(spark, data_dir, "region_counts")


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic for every hour of the week."""
    return dashboard.weekday_hour_heatmap(cleaned(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic cube over country, region, altitude zone and hour."""
    return dashboard.traffic_cube(cleaned(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified random sample of 200 reports per altitude zone and speed category."""
    return dashboard.scatter_sample(clean(with_row_id(read(spark, data_dir))))


def approx_unique_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per country and region, with subtotals."""
    return sketches.approx_unique_aircraft(cleaned(spark, data_dir))


def approx_rolling_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct aircraft per region from stored daily sketches."""
    return sketches.rolling_aircraft(
        _materialize_dataset(spark, data_dir, "daily_aircraft_sketches")
    )


def approx_speed_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of speed, altitude and vertical rate per altitude zone."""
    return sketches.approx_feature_quantiles(cleaned(spark, data_dir))
