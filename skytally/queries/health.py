"""Queries for data quality and ingestion monitoring."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import monitoring, quality, sketches
from skytally.operators.cleaning import filter_valid_reports
from skytally.operators.frames import spread
from skytally.operators.versions import refresh_versions
from skytally.queries.inputs import read
from skytally.sources.landed import ACTIVITY_LOG, API_SNAPSHOTS, ENVELOPE_MESSAGES


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, and those retained by cleaning, per quality flag."""
    return quality.quality_flag_counts(read(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and range of each raw column."""
    return quality.column_profile(read(spark, data_dir))


def duplicate_report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on duplicate reports and conflicting versions."""
    return quality.duplicate_report_stats(read(spark, data_dir))


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns sent by multiple ICAO addresses within the same 15-minute window."""
    return quality.callsign_conflicts(read(spark, data_dir))


def cleaning_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the two cleaning rule sets label the same rows differently."""
    return quality.cleaning_variant_diff(read(spark, data_dir))


def stale_labels_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that no longer match their row's values after older versions are refreshed."""
    cleaned = refresh_versions(filter_valid_reports(read(spark, data_dir)))
    return quality.stale_labels(cleaned.filter("refreshed"))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among the feed's ICAO addresses and callsigns."""
    return sketches.approx_heavy_hitters(read(spark, data_dir))


def envelope_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered envelopes and those whose declared counts don't match their content."""
    return monitoring.envelope_delivery_check(
        spread(read(spark, data_dir, ENVELOPE_MESSAGES))
    )


def activity_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit trail by day and job."""
    return monitoring.activity_log_summary(read(spark, data_dir, ACTIVITY_LOG))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly row counts in the audit trail against the raw table."""
    activity_log = read(spark, data_dir, ACTIVITY_LOG)
    return monitoring.audit_reconciliation(read(spark, data_dir), activity_log)


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls, and flag those that would stop or pause a poller."""
    return monitoring.poll_outages(spread(read(spark, data_dir, API_SNAPSHOTS)))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long reports take to reach the raw table."""
    return monitoring.ingestion_lag(read(spark, data_dir))
