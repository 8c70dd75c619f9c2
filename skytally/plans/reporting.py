"""Jobs that publish CSV exports and dashboard datasets from the cleaned table."""

from pyspark.sql import DataFrame

from skytally.operators import congestion, dashboard, sketches
from skytally.sources.csv_files import read_report, write_report
from skytally.sources.warehouse import Warehouse

CONGESTION_EXPORT = "congestion"
CONGESTION_REPORTS = {
    "top_countries": congestion.top_countries,
    "hourly_traffic": congestion.hourly_traffic,
    "region_altitude_traffic": congestion.region_altitude_traffic,
    "route_congestion": congestion.route_congestion,
    "speed_distribution": congestion.speed_distribution,
}

DASHBOARD_DATASETS = {
    "active_positions": dashboard.active_positions,
    "region_counts": dashboard.region_counts,
    "top_countries": congestion.top_countries,
    "hourly_traffic": congestion.hourly_traffic,
    "daily_aircraft_sketches": sketches.daily_aircraft_sketches,
}


def export_congestion_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Export the five congestion reports as CSV, and return each as read back from its file.

    All five read the same version of the cleaned table, and replace the previous export together.
    """
    cleaned = warehouse.cleaned.read()
    reports = {
        name: build_report(cleaned) for name, build_report in CONGESTION_REPORTS.items()
    }
    export_dir = warehouse.export(CONGESTION_EXPORT).next_version()
    with export_dir.publishing() as staging_dir:
        for name, report in reports.items():
            write_report(report, staging_dir / name)
    return {
        name: read_report(export_dir / name, report.schema)
        for name, report in reports.items()
    }


def refresh_dataset(warehouse: Warehouse, name: str, cleaned: DataFrame) -> DataFrame:
    """Rebuild one dashboard dataset and return its stored rows."""
    return warehouse.store(name, DASHBOARD_DATASETS[name](cleaned))


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Rebuild all dashboard datasets from the same version of the cleaned table."""
    cleaned = warehouse.cleaned.read()
    for name in DASHBOARD_DATASETS:
        refresh_dataset(warehouse, name, cleaned)
