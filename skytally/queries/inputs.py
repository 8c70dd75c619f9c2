"""Query helpers for reading input tables and creating isolated warehouses."""

from pyspark.sql import DataFrame, SparkSession

from skytally.behaviour.scoring import prepare_model_input
from skytally.operators.cleaning import clean
from skytally.plans.anomalies import install_model
from skytally.plans.setup import import_raw
from skytally.session import scratch_path
from skytally.sources.landed import FLIGHTS_RAW, LandedTable
from skytally.sources.warehouse import Warehouse


def read(
    spark: SparkSession, data_dir: str, table: LandedTable = FLIGHTS_RAW
) -> DataFrame:
    return table.read(spark, table.path_in(data_dir))


def stream(
    spark: SparkSession, data_dir: str, table: LandedTable = FLIGHTS_RAW
) -> DataFrame:
    return table.stream(spark, table.path_in(data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table lazily, so only the labels a query uses are computed."""
    return clean(read(spark, data_dir))


def load_usable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports that are valid input for the behaviour model."""
    return prepare_model_input(cleaned(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    root = scratch_path(spark)
    return Warehouse(spark, root, database=root.rpartition("/")[2].replace("-", "_"))


def create_warehouse_with_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with an appendable raw table seeded from ``data_dir``."""
    warehouse = create_empty_warehouse(spark)
    import_raw(warehouse, read(spark, data_dir))
    return warehouse


def create_warehouse_with_model(spark: SparkSession) -> Warehouse:
    """Create a warehouse with the built-in model installed."""
    warehouse = create_empty_warehouse(spark)
    install_model(warehouse)
    return warehouse
