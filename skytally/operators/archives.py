"""Validate, restore and summarize archived batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import records
from skytally.operators.frames import with_fields
from skytally.schemas import RAW


def validate_archive_files(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON array file with its raw ``records`` and any validation ``error``."""
    validation_result = records.validate_load(
        records.parse_staged_records("content", RAW, "array<{}>"), RAW
    )
    return with_fields(files_df, validation_result).select(
        "object_path", "records", "error"
    )


def extract_restorable_rows(validated_df: DataFrame) -> DataFrame:
    """Return the raw rows from files that passed validation."""
    return validated_df.filter("error IS NULL").selectExpr("inline(records)")


def summarize_archive(archived_df: DataFrame) -> DataFrame:
    """Count records and distinct aircraft per poll and archive."""
    return archived_df.groupBy("poll_id", "archive_name").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
    )
