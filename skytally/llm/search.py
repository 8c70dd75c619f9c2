"""Exact top-k search by inner product.

Queries and candidates are randomly partitioned into blocks of bounded size, so identical vectors do
not cause skew. Each pair of blocks runs one dual-tree search, and only its top k candidates per
query are shuffled for the final merge.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import get_value_lengths
from skytally.llm.cover_tree import VectorBlock, DualTreeSearch
from skytally.llm.frames import stored

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")]
)


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows, assign row ids, and quantize each component x to floor(scale * x)."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(is_finite & F.col("vec_id").isNotNull())
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row_id = F.monotonically_increasing_id().alias("row")
    return stored(
        valid_vectors.select(
            row_id, F.col("vec_id").cast("long"), quantized.alias("vector")
        )
    )


def _build_vector_block(table: pa.Table, n_dims: int) -> VectorBlock:
    list_array = table["vector"].combine_chunks()
    vectors = np.zeros((len(list_array), n_dims), np.int64)
    vectors[np.arange(n_dims) < get_value_lengths(list_array)[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return VectorBlock(table["vec_id"].to_numpy(), vectors)


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    search = DualTreeSearch(
        _build_vector_block(queries, n_dims), _build_vector_block(candidates, n_dims), k
    )
    found = search.found
    query_keys = queries.select(["row", "vec_id"]).take(np.nonzero(found)[0])
    return pa.table(
        [*query_keys.columns, search.ids[found], search.scores[found]],
        schema=_MATCH_SCHEMA,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates by score for each query: query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product after
    quantizing each component x to floor(scale * x), with components and scores limited to the range
    of a long. Ties are broken by the smaller id. A query never matches candidates with its own id,
    and gets fewer than ``k`` results if there are too few candidates. Rows with a null id, a null
    vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded. Rows are
    not deduplicated.

    Other columns are ignored. If either input is empty, the result is empty.
    """
    queries = _quantize_vectors(queries, scale)
    candidates = _quantize_vectors(candidates, scale)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_candidate_blocks = max(
        math.ceil(candidates.count() / block_rows),
        math.ceil(parallelism / n_query_blocks),
    )

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("row"), F.lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    query_blocks = queries.select(
        "*",
        assign_block(n_query_blocks).alias("i"),
        explode_blocks(n_candidate_blocks).alias("j"),
    )
    candidate_blocks = candidates.select(
        "*",
        explode_blocks(n_query_blocks).alias("i"),
        assign_block(n_candidate_blocks).alias("j"),
    )
    # Block pairs are small but compute-heavy, so AQE must not coalesce their partitions.
    n_partitions = min(n_query_blocks * n_candidate_blocks, 64 * parallelism) * 2
    query_blocks, candidate_blocks = (
        df.repartition(n_partitions, "i", "j")
        for df in (query_blocks, candidate_blocks)
    )
    block_pairs = query_blocks.groupBy("i", "j").cogroup(
        candidate_blocks.groupBy("i", "j")
    )
    matches = block_pairs.applyInArrow(
        lambda query_block, candidate_block: _search_blocks(
            query_block, candidate_block, k
        ),
        "query long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
