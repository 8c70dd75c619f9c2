"""Fixed-size stratified random sampling that is deterministic for a given input and seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.frames import top_n_per_group

_UNIFORM_BITS = 52


def _smallest_sample_keys_expr(sample_size: int) -> str:
    """Build SQL for the ``sample_size`` smallest sample keys among a row's duplicates.

    Each duplicate has an independent exponential key. The spacing to the next smallest of n such
    keys is exponential with rate n (Renyi, 1953), so a row with millions of ``copies`` costs no
    more than one with ``sample_size``.
    """

    def build_spacing_sql(draw_index: str) -> str:
        random_bits = f"shiftrightunsigned(xxhash64(row_hash, {draw_index}), {64 - _UNIFORM_BITS})"
        return f"-ln(({random_bits} + 0.5D) / {2**_UNIFORM_BITS}) / (copies - {draw_index})"

    initial_keys = f"array({build_spacing_sql('0L')})"
    draw_indices = f"sequence(1, least(copies, {sample_size}) - 1)"
    append_key = f"(tickets, drawn) -> tickets || array(element_at(tickets, -1) + {build_spacing_sql('drawn')})"
    return f"if(least(copies, {sample_size}) = 1, {initial_keys}, aggregate({draw_indices}, {initial_keys}, {append_key}))"


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int = 0,
    distinct: bool = False,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all if it has fewer, and add ``stratum_size``.

    Sampling is uniform: the rows with the smallest random keys (``ticket``) are selected. Exact
    duplicates are sampled independently, which requires counting them first. If the rows are known
    to be ``distinct``, each task keeps its local top rows and no other rows are shuffled.
    """
    row_hash_sql = f"xxhash64({seed}, {', '.join(df.columns)}) AS row_hash"
    if distinct:
        candidates = df.selectExpr("*", row_hash_sql).withColumn(
            "ticket", F.col("row_hash")
        )
    else:
        row_counts = df.groupBy(df.columns).agg(F.expr("count(*) AS copies"))
        candidates = row_counts.selectExpr("*", row_hash_sql)
        candidates = candidates.selectExpr(
            "*", f"explode({_smallest_sample_keys_expr(sample_size)}) AS ticket"
        )
    sample = top_n_per_group(
        candidates, strata, ["ticket", "row_hash"], sample_size, "place"
    )
    stratum_sizes = df.groupBy(*strata).agg(F.expr("count(*) AS stratum_size"))
    return sample.join(stratum_sizes, list(strata)).select(*df.columns, "stratum_size")
