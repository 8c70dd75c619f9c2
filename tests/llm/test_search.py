"""The dual-tree search is exact, and prunes where the data allows it."""

import math

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.cover_tree import VectorBlock, DualTreeSearch
from skytally.llm.search import top_inner_products
from skytally.llm.sql import load_duckdb_sql
from tests.comparing import assert_results_equal, run_duckdb_sql, values
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def assert_search_matches_brute_force(vectors: np.ndarray, k: int) -> DualTreeSearch:
    """Query with every tenth vector and compare the top k against a brute-force search."""
    ids = np.arange(len(vectors))
    search = DualTreeSearch(
        VectorBlock(ids[::10], vectors[::10], 4), VectorBlock(ids, vectors, 16), k
    )
    for query_id, neighbour_ids in zip(ids[::10], search.ids):
        ranked = np.lexsort((ids, -(vectors @ vectors[query_id])))
        assert list(neighbour_ids) == list(ranked[ranked != query_id][:k])
    return search


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 50), (3, 2), (8, 1), (64, 1000)]
)
def test_results_are_exact_despite_ties(dimensions, spread):
    assert_search_matches_brute_force(
        np.random.default_rng(1).integers(-spread, spread + 1, (800, dimensions)), k=7
    )


def test_clustered_vectors_are_mostly_pruned():
    rng = np.random.default_rng(2)
    centers = rng.integers(-1000, 1000, (30, 16))
    vectors = centers[rng.integers(30, size=3000)] + rng.integers(-30, 30, (3000, 16))
    assert (
        assert_search_matches_brute_force(vectors, k=5).pairs_scored < 0.25 * 300 * 3000
    )


def test_identical_vectors_score_only_k_plus_one_pairs_per_query():
    assert (
        assert_search_matches_brute_force(np.full((2000, 8), 7), k=5).pairs_scored
        == 200 * 6
    )


def test_tree_satisfies_covering_and_nesting_invariants():
    block = VectorBlock(
        np.arange(500),
        np.random.default_rng(3).integers(-99, 99, (500, 4)),
        leaf_size=4,
    )
    stack = [block.root]
    while stack:
        node = stack.pop()
        offsets = block.points[node.members] - block.points[node.members[0]]
        assert np.linalg.norm(offsets, axis=1).max() == pytest.approx(node.radius)
        if node.children:
            assert node.children[0].members[0] == node.members[0]
            child_members = np.concatenate([child.members for child in node.children])
            assert sorted(child_members) == sorted(node.members)
        stack += node.children


def test_handles_edge_case_vectors_across_blocks(spark):
    valid_rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        *[(3, [0.5, 0.0])] * 2,
        (4, []),
        (5, [1e30]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    )
    result_df = top_inner_products(
        vectors.filter("vec_id IN (1, 4, 8)"), vectors, block_rows=1
    )
    query_1_matches = [(5, 2**63 - 1), (2, 2**19), (3, 2**19), (3, 2**19), (4, 0)]
    query_4_matches = [(vec_id, 0) for vec_id in (1, 2, 3, 3, 5)]
    assert values(result_df) == [
        (query_id, rank, *match)
        for query_id, matches in ((1, query_1_matches), (4, query_4_matches))
        for rank, match in enumerate(matches, start=1)
    ]
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_query_matches_duckdb_reference(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, load_duckdb_sql("nearest_embeddings"))
    assert_results_equal(queries.nearest_embeddings(spark, sample_dir), expected)
