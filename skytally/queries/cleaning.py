"""Queries for full and daily incremental cleaning."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.labels import CleaningRules
from skytally.operators.cleaning import filter_valid_reports
from skytally.operators.versions import latest_versions
from skytally.plans import maintenance
from skytally.plans.cleaning import DuplicateStrategy, rebuild_cleaned
from skytally.queries.inputs import create_empty_warehouse, read
from skytally.schemas import RAW
from skytally.sources.landed import FLIGHTS_RAW, LandedFiles


def _run_cleaning(
    spark: SparkSession, data_dir: str, rules: CleaningRules, repeats: DuplicateStrategy
) -> DataFrame:
    raw = read(spark, data_dir)
    return rebuild_cleaned(create_empty_warehouse(spark), raw, rules, repeats).drop(
        "processed_at"
    )


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table of valid, labelled reports, leaving duplicates unchanged."""
    return _run_cleaning(spark, data_dir, CleaningRules.JOB, DuplicateStrategy.KEEP)


def clean_flights_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table with the console rules, which don't handle nulls or negative speed."""
    return _run_cleaning(spark, data_dir, CleaningRules.CONSOLE, DuplicateStrategy.KEEP)


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table, updating older versions of each report with its latest values."""
    return _run_cleaning(spark, data_dir, CleaningRules.JOB, DuplicateStrategy.REFRESH)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its audit entries, with written and updated row counts."""
    warehouse = create_empty_warehouse(spark)
    rebuild_cleaned(warehouse, read(spark, data_dir))
    return warehouse.audit_trail().drop("execution_timestamp")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each report."""
    return latest_versions(filter_valid_reports(read(spark, data_dir))).select(
        *RAW.names
    )


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated cleaned table by merging daily loads in order."""
    raw = LandedFiles(spark, FLIGHTS_RAW, FLIGHTS_RAW.path_in(data_dir))
    return maintenance.clean_daily_loads(create_empty_warehouse(spark), raw).drop(
        "processed_at"
    )


def aircraft_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per aircraft by upserting daily loads in order."""
    raw = LandedFiles(spark, FLIGHTS_RAW, FLIGHTS_RAW.path_in(data_dir))
    return maintenance.summarize_daily_loads(create_empty_warehouse(spark), raw)
