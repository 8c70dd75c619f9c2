"""Data quality metrics for the raw data and the effects of cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skytally.functions.clock import period_start, utc_date
from skytally.functions.labels import (
    CleaningRules,
    data_quality_flag,
    speed_and_altitude_labels,
)
from skytally.functions.measures import total, unique_aircraft
from skytally.operators.cleaning import (
    is_airborne,
    is_valid,
    filter_timestamped,
    filter_valid_reports,
)
from skytally.schemas import BOOLEAN, DOUBLE, STRING, TIMESTAMP


def quality_flag_counts(raw: DataFrame) -> DataFrame:
    """Count total, valid and valid airborne rows per day, source and quality flag."""
    return (
        raw.withColumn("data_quality_flag", data_quality_flag())
        .groupBy(
            utc_date("ingestion_timestamp").alias("ingestion_date"),
            "ingestion_source",
            "data_quality_flag",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_valid()).alias("kept_count"),
            F.count_if(is_valid() & is_airborne()).alias("analysed_count"),
        )
    )


def _profile_value_expr(position: int, field: StructField) -> str:
    """Build a ``stack`` row with a field's position and exact value in one of three typed columns."""
    templates_by_type = {
        STRING: "{0}, NULL, NULL",
        DOUBLE: "NULL, {0}, NULL",
        TIMESTAMP: "NULL, NULL, unix_micros({0})",
        BOOLEAN: "NULL, NULL, bigint({0})",
    }
    return f"{position}, {templates_by_type[field.dataType].format(f'`{field.name}`')}"


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and exact distinct counts and numeric range in one scan."""
    fields = df.schema.fields
    stack_args = ", ".join(
        _profile_value_expr(position, field) for position, field in enumerate(fields)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (position, text, number, ticks)"
        )
        .groupBy("position", "text", "number", "ticks")
        .count()
    )
    column_positions = df.sparkSession.range(
        0, len(fields), numPartitions=1
    ).selectExpr("int(id) AS position")
    is_null = "(text IS NULL AND number IS NULL AND ticks IS NULL)"
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(F.get(F.lit(df.columns), "position").alias("column_name"))
        .agg(
            total("count").alias("row_count"),
            total("count", where=is_null).alias("null_count"),
            total("count", where="text = ''").alias("empty_count"),
            F.expr(f"count_if(NOT {is_null}) AS distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def duplicate_report_stats(raw: DataFrame) -> DataFrame:
    """Count duplicated reports, and those with conflicting versions, per event date."""
    readings_sql = "struct(callsign, velocity, baro_altitude)"
    reports = (
        filter_timestamped(raw)
        .filter(F.isnotnull("icao24"))
        .groupBy("time_position", "icao24")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr(f"min({readings_sql}) != max({readings_sql}) AS conflicting"),
            F.expr("min(ingestion_source) != max(ingestion_source) AS cross_source"),
        )
    )
    return reports.groupBy(utc_date("time_position").alias("event_date")).agg(
        F.sum("versions").alias("row_count"),
        F.count("*").alias("report_count"),
        F.count_if(F.col("versions") > 1).alias("repeated_reports"),
        F.count_if("conflicting").alias("conflicting_reports"),
        F.count_if("cross_source").alias("cross_source_reports"),
        F.max("versions").alias("max_versions"),
    )


def callsign_conflicts(raw: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """Find ambiguous callsigns: those used by multiple ICAO addresses in the same time slot."""
    return (
        filter_timestamped(raw)
        .filter("icao24 IS NOT NULL AND callsign != ''")
        .groupBy("callsign", period_start("time_position", slot_seconds).alias("slot"))
        .agg(unique_aircraft())
        .filter("unique_aircraft > 1")
        .groupBy("callsign")
        .agg(
            F.expr("count(*) AS conflict_slots"),
            F.expr("max(unique_aircraft) AS peak_addresses"),
            F.expr("min(slot) AS first_slot"),
            F.expr("max(slot) AS last_slot"),
        )
    )


def _find_label_mismatches(df: DataFrame, **label_sets: dict[str, Column]) -> DataFrame:
    """Return each row once for every ``label_column`` on which the two named label sets differ."""
    (left_name, left), (right_name, right) = label_sets.items()
    label_pairs = [
        F.struct(
            F.lit(name).alias("label_column"),
            left[name].alias(left_name),
            right[name].alias(right_name),
        )
        for name in left
    ]
    return df.select("*", F.inline(F.array(label_pairs))).filter(
        F.col(left_name) != F.col(right_name)
    )


def cleaning_variant_diff(raw: DataFrame) -> DataFrame:
    """Count the reports that the job and console cleaning rules label differently."""
    return (
        _find_label_mismatches(
            filter_valid_reports(raw),
            job_label=speed_and_altitude_labels(CleaningRules.JOB),
            console_label=speed_and_altitude_labels(CleaningRules.CONSOLE),
        )
        .groupBy("label_column", "job_label", "console_label")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("on_ground")).alias("airborne_count"),
            F.count_distinct("icao24").alias("aircraft_count"),
        )
    )


def stale_labels(cleaned: DataFrame) -> DataFrame:
    """Count stored labels that no longer match their row's values, e.g. after a version refresh."""
    current = speed_and_altitude_labels()
    stored = {name: F.col(name) for name in current}
    return (
        _find_label_mismatches(cleaned, stored_label=stored, current_label=current)
        .groupBy("label_column", "stored_label", "current_label")
        .agg(F.count("*").alias("row_count"))
    )
