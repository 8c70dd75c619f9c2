"""General DataFrame helpers, mostly for controlling physical execution."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.session import shared_root

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 200_000

_TASKS_PER_SMALL_SPLIT = 4
_PARTITIONS_PER_TASK = 16
_BRANCHES = 64


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the cluster's shared directory."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow lookup and broadcast it if within ``max_rows``. Larger ones shuffle as usual."""
    lookup = checkpointed(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def spread(scan: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Repartition a CPU-heavy scan that has too few input splits for the available cores.

    JSON compresses so well that one small file can take seconds to parse. An input with enough
    splits is not shuffled. Range partitioning on a time-based ``order`` means each task later
    writes to only a few date partitions.
    """
    num_splits = scan.rdd.getNumPartitions()
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if not 0 < num_splits <= num_cores // 2:
        return scan
    num_partitions = min(num_cores, num_splits * _TASKS_PER_SMALL_SPLIT)
    return (
        scan.repartitionByRange(num_partitions, *order)
        if order
        else scan.repartition(num_partitions)
    )


def repartition_by_cores(rows: DataFrame) -> DataFrame:
    """Coalesce an aggregate to about one partition per core before it is cached.

    Adaptive query execution coalesces small partitions, but not those of a cached result. Few cores
    may be allocated at the time, so the number of shuffle partitions per task is capped.
    """
    spark = rows.sparkSession
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_TASK
    )
    return rows.coalesce(max(spark.sparkContext.defaultParallelism, min_partitions))


def with_value(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add an expensive SQL expression as a column, evaluating it once per row.

    The optimizer would inline a plain projection into every filter that uses it. Wrapping the
    expression in a generator prevents this.
    """
    return rows.selectExpr("*", f"explode(array({value})) AS {name}")


def with_fields(rows: DataFrame, struct_expr: str) -> DataFrame:
    """Like :func:`with_value`, but expand a struct's fields into columns."""
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, aliasing ``left`` as ``own`` and ``right`` as ``other``."""
    join_condition = " AND ".join(f"own.{name} <=> other.{name}" for name in on)
    return left.alias("own").join(right.alias("other"), F.expr(join_condition), how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all its columns (null-safe semi join)."""
    return join_null_safe(rows, keys, keys.columns, "semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_by_keys` excludes (null-safe anti join)."""
    return join_null_safe(rows, keys, keys.columns, "anti")


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and apply ``aggregates``, which maps column names to aggregate functions."""
    agg_exprs = (
        F.expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    )
    return rows.groupBy(*keys).agg(*agg_exprs)


def with_partition_salt(rows: DataFrame) -> DataFrame:
    """Add a ``branch`` salt derived from the partition ID, for two-stage aggregation."""
    return rows.withColumn("branch", F.expr(f"spark_partition_id() % {_BRANCHES}"))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle. Those rows are then ranked per salt
    first, so a group's final task gets a bounded number of rows regardless of the task count.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).where(
            f"{rank_col} <= {size}"
        )

    return take_top_n(
        take_top_n(with_partition_salt(rows), *keys, "branch"), *keys
    ).drop("branch")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
