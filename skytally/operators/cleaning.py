"""Validation and labelling of raw reports. No shuffles are needed, so it also runs on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import clock, labels
from skytally.functions.labels import CleaningRules


def is_valid() -> Column:
    """Check that a report has a non-null aircraft id and country, and in-range coordinates."""
    return F.expr(
        "icao24 IS NOT NULL AND origin_country IS NOT NULL"
        " AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    )


def is_airborne() -> Column:
    """Check that a report is airborne and flagged as valid. A null ``on_ground`` never matches."""
    return F.expr("NOT on_ground AND data_quality_flag = 'VALID'")


def filter_valid_reports(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(is_valid())


def with_labels(
    reports: DataFrame, rules: CleaningRules = CleaningRules.JOB
) -> DataFrame:
    """Add the speed, altitude, region, time and quality labels."""
    return reports.withColumns(
        {
            "speed_category": labels.speed_category(rules),
            "altitude_zone": labels.altitude_zone(rules),
            "geographic_region": labels.geographic_region(),
            "hour_of_day": clock.hour_of_day("time_position"),
            "day_of_week": clock.day_of_week("time_position"),
            "data_quality_flag": labels.data_quality_flag(rules),
        }
    )


def clean(raw_df: DataFrame, rules: CleaningRules = CleaningRules.JOB) -> DataFrame:
    """Filter out invalid reports and add labels. Duplicates are not removed."""
    return with_labels(filter_valid_reports(raw_df), rules)


def with_processed_at(reports: DataFrame) -> DataFrame:
    return reports.withColumn("processed_at", F.current_timestamp())


def filter_airborne(cleaned_df: DataFrame) -> DataFrame:
    """Return the valid airborne reports used in traffic analyses."""
    return cleaned_df.filter(is_airborne())


def filter_timestamped(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null ``time_position``."""
    return reports.filter("time_position IS NOT NULL")
