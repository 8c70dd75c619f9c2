"""Exact percentiles of groups that are far too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.frames import broadcast_if_small

# Log-scale buckets with a relative width of about 0.1%. All doubles fit in 1.5 million buckets.
_BUCKETS_PER_E_FOLD = 1000


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    ``percentiles`` maps output column names to percent levels. Keys and values must not be null.
    The first pass builds a fine-grained histogram to locate the bucket containing each target
    rank. The second pass sorts only the distinct values in those buckets.
    """
    bucket_sql = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_E_FOLD})"
    )
    bucketed = df.selectExpr(*keys, value_col, f"{bucket_sql} AS bucket")
    partition_by = f"PARTITION BY {', '.join(keys)}"
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_by} ORDER BY bucket) - count AS below",
            f"sum(count) OVER ({partition_by}) AS size",
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "rank", F.expr("greatest((size * percent + 99) div 100, 1) - below")
        )
        .filter("rank BETWEEN 1 AND count")
        .select(*keys, "bucket", "percent", "rank")
    )
    percentile_exprs = (
        F.expr(f"min({value_col}) FILTER (WHERE percent = {percent}) AS {name}")
        for name, percent in percentiles.items()
    )
    return (
        bucketed.join(broadcast_if_small(target_buckets), [*keys, "bucket"])
        .groupBy(*keys, "percent", "rank", value_col)
        .count()
        .withColumn(
            "reached",
            F.expr(f"sum(count) OVER ({partition_by}, percent ORDER BY {value_col})"),
        )
        .filter("reached >= rank")
        .groupBy(*keys)
        .agg(*percentile_exprs)
    )
