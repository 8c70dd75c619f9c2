"""The job that rebuilds the cleaned table."""

from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skytally.functions.labels import CleaningRules
from skytally.operators import cleaning, versions
from skytally.plans.audit import failure_logged, log_steps
from skytally.sources.warehouse import CLEANED_TABLE, Warehouse

TRANSFORM_STEP = "data_cleaning_transform"
DEDUPLICATE_STEP = "data_cleaning_deduplicate"
WHOLE_JOB = "data_cleaning_pipeline"


class DuplicateStrategy(Enum):
    """How to handle older versions of a report."""

    REFRESH = "refresh"  # update with the latest callsign, speed, altitude and ingestion timestamp
    LATEST = "latest"  # drop older versions
    KEEP = "keep"  # keep older versions unchanged


def _label_and_resolve_duplicates(
    valid_reports: DataFrame, rules: CleaningRules, repeats: DuplicateStrategy
) -> DataFrame:
    if repeats is DuplicateStrategy.REFRESH:
        return versions.refresh_versions(valid_reports, rules)
    reports = (
        versions.latest_versions(valid_reports)
        if repeats is DuplicateStrategy.LATEST
        else valid_reports
    )
    return cleaning.with_labels(reports, rules).withColumn("refreshed", F.lit(False))


def rebuild_cleaned(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    rules: CleaningRules = CleaningRules.JOB,
    repeats: DuplicateStrategy = DuplicateStrategy.REFRESH,
) -> DataFrame:
    """Rebuild and return the cleaned table from ``raw``, by default the warehouse's raw table.

    Labelling and deduplication share one query plan and one write. They are audited as two steps,
    recording the rows that passed validation and the rows that were updated or removed.
    """
    with failure_logged(warehouse, WHOLE_JOB):
        valid_reports = cleaning.filter_valid_reports(
            warehouse.raw.read() if raw is None else raw
        )
        observation = Observation()
        rows = (
            _label_and_resolve_duplicates(valid_reports, rules, repeats)
            .observe(
                observation,
                F.count("*").alias("written"),
                F.count_if("refreshed").alias("updated"),
            )
            .drop("refreshed")
        )
        cleaned = warehouse.store(CLEANED_TABLE, cleaning.with_processed_at(rows))
        written_count = observation.get["written"]
        updated_count = observation.get["updated"]
        removed_count = (
            valid_reports.count() - written_count
            if repeats is DuplicateStrategy.LATEST
            else 0
        )
        step_counts = {TRANSFORM_STEP: written_count + removed_count}
        if repeats is not DuplicateStrategy.KEEP:
            step_counts[DEDUPLICATE_STEP] = updated_count + removed_count
        log_steps(warehouse, step_counts)
        return cleaned
