"""Distributed connected components for graphs of any size.

Randomized contraction (Bögeholz, Brand and Todor, 2020) shrinks the graph until union-find can
finish it in a single task. This takes a logarithmic number of rounds regardless of topology.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import stored

_MAX_LOCAL_EDGES = 250_000


def _union_find(edge_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in edge_batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    columns = [list(parent), [find_root(node) for node in parent]]
    yield pa.record_batch(
        [pa.array(c, pa.int64()) for c in columns], ["node", "component"]
    )


def assign_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Set ``label_col`` to the component of ``node_col``. Unmatched nodes use their own id."""
    joined = df.join(labels.toDF(node_col, "new_label"), node_col, "left")
    return joined.withColumn(label_col, F.coalesce("new_label", node_col)).drop(
        "new_label"
    )


def connected_components(
    edges: DataFrame, max_local_links: int = _MAX_LOCAL_EDGES, seed: int = 0
) -> DataFrame:
    """Map each ``node`` in the materialized edges ``(a, b)`` to its ``component``, a node id."""
    if edges.count() <= max_local_links:
        return stored(
            edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
        )

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("end")
    )
    representatives = stored(
        candidates.groupBy("node").agg(
            F.min_by("end", hash_node("end")).alias("component")
        )
    )
    relabelled_edges = assign_component_labels(
        assign_component_labels(edges, representatives, "a", "a"),
        representatives,
        "b",
        "b",
    )
    contracted_edges = stored(
        relabelled_edges.filter("a != b").select("a", "b").distinct()
    )
    contracted_labels = connected_components(
        contracted_edges, max_local_links, seed + 1
    )
    labels = assign_component_labels(
        representatives, contracted_labels, "component", "component"
    )
    return stored(labels.select("node", "component"))
