"""Skew-resistant operations on each key's ordered rows.

One aircraft address can account for a third of a table, so a window partitioned by key alone would
not finish. Rows are sorted within short time slices instead. Only the slice boundaries go through
a second window, whose size depends on the time span rather than the row count.

Throughout, consecutive rows are exposed as the struct columns ``previous`` and ``current``. The
``order`` columns must start with a timestamp, contain no nulls and be unique within a key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, period_number
from skytally.functions.sql_text import struct_sql


@dataclass(frozen=True)
class Measure:
    """A metric of a run that can be computed by merging partial aggregates.

    ``combine`` names the aggregate function that merges them, and ``of_row`` is the SQL value for
    a single ``row``. ``of_step`` is added for each pair of consecutive rows in the run.
    """

    name: str
    combine: str
    of_row: str
    of_step: Column | None = None


def _assign_time_slices(
    df: DataFrame, key: str, order: Sequence[str], slice_seconds: int
) -> DataFrame:
    """Partition by key and time ``slice``, packing the rest into a ``row`` sorted by ``order``."""
    other_cols = [name for name in df.columns if name not in (key, *order)]
    return (
        df.withColumn("slice", period_number(order[0], slice_seconds))
        .selectExpr(key, "slice", f"{struct_sql([*order, *other_cols])} AS row")
        .repartition(key, "slice")
        .sortWithinPartitions(key, "slice", "row")
    )


def steps(
    df: DataFrame, key: str, order: Sequence[str], slice_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return every pair of consecutive rows for each key."""
    sliced = _assign_time_slices(df, key, order, slice_seconds)
    within_slice_pairs = sliced.selectExpr(
        key,
        f"lag(row) OVER (PARTITION BY {key}, slice ORDER BY row) AS previous",
        "row AS current",
    )
    cross_slice_pairs = (
        sliced.groupBy(key, "slice")
        .agg(F.expr("min(row) AS current"), F.expr("max(row) AS last"))
        .selectExpr(
            key, f"lag(last) OVER (PARTITION BY {key} ORDER BY slice)", "current"
        )
    )
    return within_slice_pairs.union(cross_slice_pairs).filter("previous IS NOT NULL")


def _slice_window_spec(key: str) -> str:
    return f"PARTITION BY {key}, slice ORDER BY first"


def _with_neighbours(segments: DataFrame, key: str) -> DataFrame:
    """Fill null ``before`` and ``after`` rows from the adjacent segments in the same slice."""
    return segments.selectExpr(
        "* EXCEPT (before, after)",
        f"coalesce(before, lag(last) OVER ({_slice_window_spec(key)})) AS before",
        f"coalesce(after, lead(first) OVER ({_slice_window_spec(key)})) AS after",
    )


def _merge_adjacent_segments(
    segments: DataFrame,
    key: str,
    is_same_run: Column,
    measures: Sequence[Measure],
    *extra_aggregates: str,
) -> DataFrame:
    """Merge consecutive segments of a run within each slice, adding any ``extra_aggregates``."""
    flagged = (
        _with_neighbours(segments, key)
        .selectExpr("*", "before AS previous", "first AS current")
        .withColumn("goes_on", is_same_run)
    )
    updated_measures = {
        measure.name: F.col(measure.name)
        + F.when(F.col("goes_on"), measure.of_step).otherwise(0)
        for measure in measures
        if measure.of_step is not None
    }
    run_number_sql = f"count_if(goes_on IS NOT TRUE) OVER ({_slice_window_spec(key)} ROWS UNBOUNDED PRECEDING)"
    aggregates = [
        "min(first) AS first",
        "max(last) AS last",
        *(
            f"{measure.combine}({measure.name}) AS {measure.name}"
            for measure in measures
        ),
        *extra_aggregates,
    ]
    return (
        flagged.withColumns({**updated_measures, "run": F.expr(run_number_sql)})
        .groupBy(key, "slice", "run")
        .agg(*map(F.expr, aggregates))
        .drop("run")
    )


def find_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    is_same_run: Column,
    measures: Sequence[Measure] = (),
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows matching ``is_same_run`` (gaps and islands).

    Each run has its ``first`` and ``last`` row, the rows immediately ``before`` and ``after`` it
    (null at the start and end of the key's rows), its ``row_count`` and the ``measures``.
    """
    measures = [Measure("row_count", "sum", "1"), *measures]
    null_neighbours = ("NULL AS before", "NULL AS after")
    row_segments = _assign_time_slices(df, key, order, slice_seconds).selectExpr(
        key,
        "slice",
        "row AS first",
        "row AS last",
        *null_neighbours,
        *(f"{measure.of_row} AS {measure.name}" for measure in measures),
    )
    segments = _merge_adjacent_segments(
        row_segments, key, is_same_run, measures, *null_neighbours
    )
    # Move boundary segments to a shared null slice for merging. The rest are already complete runs.
    segments = _with_neighbours(segments, key).withColumn(
        "slice", F.expr("if(before IS NULL OR after IS NULL, NULL, slice)")
    )
    outer_neighbours = (
        "min_by(before, first) AS before",
        "max_by(after, last) AS after",
    )
    return _merge_adjacent_segments(
        segments, key, is_same_run, measures, *outer_neighbours
    ).drop("slice")
