"""Deduplication strategies for report versions created by repeated polls and redeliveries.

Keys can be heavily skewed, so versions are selected with an aggregate: partial aggregation
reduces each input split before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.labels import CleaningRules
from skytally.functions.sql_text import struct_sql
from skytally.operators.cleaning import filter_timestamped, with_labels
from skytally.operators.frames import (
    MAX_BROADCAST_ROWS,
    checkpointed,
    join_null_safe,
    filter_by_keys,
    without_keys,
)
from skytally.schemas import CLEANED, LABELLED, RAW, REPORT_KEY

# The latest version sorts highest by these columns, with nulls lowest. The columns after the
# ingestion timestamp are tie-breakers that make the result independent of row order.
VERSION_ORDER = (
    "ingestion_timestamp",
    *(name for name in RAW.names if name not in (*REPORT_KEY, "ingestion_timestamp")),
)

# Columns copied from the latest version to older versions during a refresh.
REFRESHED_COLUMNS = ("callsign", "velocity", "baro_altitude", "ingestion_timestamp")

# A key with more rows than this bypasses the window, which would send all its rows to one task.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 20

# Time comes first: Spark sorts by a prefix of the first column, and time has higher cardinality.
_KEY = ["time_position", "icao24"]


def version(columns: Sequence[str]) -> str:
    """Build a SQL struct that contains ``columns`` and orders versions from oldest to latest.

    Tie-breakers after the last requested column cannot affect the result, so they are pruned.
    """
    value_columns = [name for name in columns if name not in REPORT_KEY]
    if derived_columns := [name for name in value_columns if name not in VERSION_ORDER]:
        return struct_sql([*VERSION_ORDER, *derived_columns])
    return struct_sql(VERSION_ORDER[: max(map(VERSION_ORDER.index, value_columns)) + 1])


def latest_versions(
    reports: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each report, with all columns or just the key and ``columns``.

    Null ``time_position`` values group together, so each aircraft keeps at most one such report.
    """
    columns = [*REPORT_KEY, *columns] if columns else reports.columns
    return (
        reports.groupBy(_KEY)
        .agg(F.expr(f"max({version(columns)}) AS newest"))
        .selectExpr(
            *(name if name in REPORT_KEY else f"newest.{name}" for name in columns)
        )
    )


def latest_labelled(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the labelled latest version of each valid report, per ``extra_keys`` group.

    ``reports`` must have the raw columns and ``processed_at``. Labels are recomputed post-shuffle.
    """
    latest_expr = F.expr(
        f"max({struct_sql([*VERSION_ORDER, 'processed_at'])}) AS newest"
    )
    latest_rows = (
        reports.groupBy(*_KEY, *extra_keys)
        .agg(latest_expr)
        .select(*_KEY, *extra_keys, "newest.*")
    )
    return with_labels(latest_rows).select(*CLEANED.names, *extra_keys)


def earliest_arrivals(candidates: DataFrame) -> DataFrame:
    """Deduplicate reports by earliest ``arrival``, keeping all rows with null ``time_position``."""
    null_time_key = F.expr("nvl2(time_position, NULL, arrival)")
    earliest_expr = F.expr(
        f"min_by({struct_sql(candidates.columns)}, arrival) AS first"
    )
    return candidates.groupBy(*_KEY, null_time_key).agg(earliest_expr).select("first.*")


def _with_latest_version(reports: DataFrame, hot_key_rows: int) -> DataFrame:
    """Add a ``newest`` column holding the latest version of each row's report.

    Regular keys use a window, which takes one shuffle. Hot-key rows avoid the shuffle and get their
    latest version from a broadcast join. The broadcast table is capped at MAX_HOT_KEYS, so any hot
    key that falls back to the window holds under 1/MAX_HOT_KEYS of the rows.
    """
    # Group rows with a null time by ingestion timestamp so they never match a newer version.
    key = [*_KEY, "own_stamp"]
    rows = reports.selectExpr(
        "*", "nvl2(time_position, NULL, ingestion_timestamp) AS own_stamp"
    )
    latest_expr = f"max({version(REFRESHED_COLUMNS)})"
    window_exprs = (
        "*",
        f"{latest_expr} OVER (PARTITION BY {', '.join(key)}) AS newest",
    )
    # Hot-key detection affects only the execution path, so a small sample is accurate enough.
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    key_counts = rows.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
    hot_key_counts = key_counts.filter(f"count > {hot_key_rows * sample_fraction}")
    hot_keys = checkpointed(
        hot_key_counts.orderBy(F.desc("count"), *key).limit(MAX_HOT_KEYS).drop("count")
    )
    if hot_keys.isEmpty():
        return rows.selectExpr(*window_exprs)
    hot_keys = F.broadcast(hot_keys)
    latest_by_hot_key = (
        filter_by_keys(rows, hot_keys)
        .groupBy(key)
        .agg(F.expr(f"{latest_expr} AS newest"))
    )
    hot_rows = join_null_safe(rows, F.broadcast(latest_by_hot_key), key).select(
        "own.*", "newest"
    )
    return without_keys(rows, hot_keys).selectExpr(*window_exprs).union(hot_rows)


def refresh_versions(
    reports: DataFrame,
    rules: CleaningRules = CleaningRules.JOB,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Label valid reports, then copy each report's latest callsign, speed, altitude and ingestion
    timestamp into its older versions.

    The row count is preserved and labels are not recomputed. The added ``refreshed`` column flags
    updated rows. A report with a null ``time_position`` never matches another.
    """
    select_exprs = (
        (
            f"if(refreshed, newest.{name}, {name}) AS {name}"
            if name in REFRESHED_COLUMNS
            else name
        )
        for name in LABELLED.names
    )
    # Add labels after the shuffle, which is a quarter smaller without them.
    return (
        with_labels(_with_latest_version(reports, hot_key_rows), rules)
        .withColumn(
            "refreshed", F.expr("ingestion_timestamp < newest.ingestion_timestamp")
        )
        .selectExpr(*select_exprs, "refreshed")
    )


def _get_existing_keys(
    existing: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return distinct keys from ``existing``, including at least all that match a candidate.

    When the candidates are small enough to broadcast, as in a micro-batch, only matches are shuffled.
    """
    existing_keys = existing.select(*key)
    if candidates.count() <= MAX_BROADCAST_ROWS:
        existing_keys = filter_by_keys(
            existing_keys, F.broadcast(candidates.select(*key))
        )
    return existing_keys.distinct()


def first_arrivals(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest candidate for each report that is not already in ``existing``.

    ``candidates`` should be cached. It must have the raw columns and ``arrival``, a unique sort key
    for arrival order. Rows with a null ``time_position`` never match, so they always count as new.
    """
    new_reports = (
        filter_timestamped(candidates)
        .groupBy(_KEY)
        .agg(F.expr(f"min_by({struct_sql(RAW.names)}, arrival) AS first"))
        .join(
            _get_existing_keys(existing, filter_timestamped(candidates), _KEY),
            _KEY,
            "anti",
        )
    )
    null_time_rows = candidates.filter("time_position IS NULL").selectExpr(*RAW.names)
    return new_reports.select("first.*").union(null_time_rows)


def find_missing_versions(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one candidate per report key and ingestion timestamp missing from ``existing``."""
    version_key = [*_KEY, "ingestion_timestamp"]
    return (
        candidates.groupBy(version_key)
        .agg(F.expr(f"max({struct_sql(RAW.names)}) AS chosen"))
        .transform(without_keys, _get_existing_keys(existing, candidates, version_key))
        .select("chosen.*")
    )
