"""Detect near-duplicate documents with bottom-k MinHash.

1. A single hash function maps each document to its set of word shingles. Its sketch is the k
   smallest values. Documents with identical sets collapse into one node.
2. An inverted index of the retained values finds overlapping sketches. Prefix filtering indexes a
   sketch under only its rarest values, enough to find every overlap that could pass step 3.
3. The k smallest values across two sketches sample the union of the sets. The fraction present in
   both estimates the Jaccard similarity, and pairs far below the threshold are dropped.
4. The remaining candidate pairs are verified by the exact Jaccard similarity of the full sets.

Only short posting lists are expanded into pairs. Members of long lists, caused by large duplicate
groups or common passages, are reindexed by the rarest values of their full sets. That filter is
exact and far more selective. Each member is then compared with one central member, which resolves
a duplicate group in linear time. Members still in different components are compared in groups,
using an upper bound on their overlap, and only those that pass are paired.

Nothing is capped. Only step 3 can miss a true match, with probability below ``miss_rate``.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import (
    Words,
    apply_in_slices,
    build_list_array,
    sizes_to_offsets,
    splitmix64_mix,
    valid_utf8_text,
)
from skytally.llm.components import connected_components, assign_component_labels
from skytally.llm.frames import (
    is_broadcastable,
    broadcast_if_small,
    pack_documents,
    row_key,
    stored,
    unpack_documents,
)

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHARD_MEMBERS = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate matching settings. ``longest_paired_list`` affects the plan, not the result."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    sketch_size: int = 64
    miss_rate: float = 1e-9
    longest_paired_list: int = 6

    @property
    def least_shared(self) -> int:
        """The minimum overlap in the union sketch of a true match, allowing for ``miss_rate``."""
        k, p = self.sketch_size, self.threshold
        tail_probs = accumulate(
            math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k)
        )
        return max(1, sum(prob <= self.miss_rate for prob in tail_probs))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of ``size`` shares with any match."""
        return F.ceil(size * self.threshold.numerator / self.threshold.denominator)

    def is_enough(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than ``width`` still produces a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = rolling_hashes * _SHINGLE_BASE + padded[shift : shift - width]
    shingles = splitmix64_mix(rolling_hashes).view(np.int64)

    shingle_sets = []
    for i, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        count = max(stop - start - width + 1, 1) if stop > start else 0
        hashes = np.sort(shingles[start + i * width :][:count])
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def _minhash_sketch(width: int, sketch_size: int | None) -> Column:
    """Return the ``size``, 128-bit ``digest`` and smallest ``values`` of each shingle ``set``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(texts, width)
        sketches = [values[:sketch_size] for values in shingle_sets]
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            build_list_array(
                sizes_to_offsets([len(values) for values in sketches]),
                np.concatenate(sketches),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "values"])

    return_schema = "size long, digest binary, values array<long>"
    return apply_in_slices(sketch_batch, return_schema, valid_utf8_text()).alias("set")


def _with_node_ids(rows: DataFrame) -> DataFrame:
    """Set ``node`` to the smallest ``row`` with the same shingle set. Empty sets stay separate."""
    by_digest = rows.filter("size > 0").groupBy("digest")
    digest_groups = by_digest.agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    )
    duplicates = stored(digest_groups.filter("copies > 1").drop("copies"))
    can_broadcast = is_broadcastable(duplicates)
    labeled = rows.join(
        F.broadcast(duplicates) if can_broadcast else duplicates, "digest", "left"
    )
    labeled = labeled.withColumn("node", F.coalesce("node", "row")).drop("digest")
    # The result is read several times, so materialize it to avoid repeating an expensive shuffle.
    return labeled if can_broadcast else stored(labeled)


def _build_inverted_index(nodes: DataFrame, min_overlap: Column) -> DataFrame:
    """Index each ``node`` under the rarest values that it shares with other nodes.

    Two arrays sharing at least ``min_overlap`` values both appear in the posting list of the rarest
    one. ``left`` counts a node's values from that one onward, an upper bound on their overlap.
    """
    value = F.explode("values").alias("value")
    shared_values = stored(
        nodes.select(value).groupBy("value").count().filter("count > 1")
    )
    postings = nodes.select("node", "size", min_overlap.alias("needed"), value).join(
        shared_values, "value"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("value")
    )
    ranked = postings.withColumn("left", F.row_number().over(frequency_window))
    return stored(
        ranked.filter("left >= needed").select("value", "node", "size", "left")
    )


def _alias_pair_side(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Alias one side of a pair: rename ``node`` to ``name`` and suffix ``columns`` with it."""
    return df.withColumnsRenamed({"node": name} | {c: f"{c}_{name}" for c in columns})


def _plausible(
    pairs: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the candidate pairs that the union-sketch similarity estimate does not rule out."""
    for side in "ab":
        pairs = pairs.join(
            _alias_pair_side(sketches.select("node", "values"), side, "values"), side
        )
    union_sketch = F.slice(
        F.sort_array(F.array_union("values_a", "values_b")), 1, config.sketch_size
    )
    overlap = F.size(
        F.array_intersect(F.array_intersect("values_a", "values_b"), union_sketch)
    )
    min_overlap = F.least(
        F.lit(config.least_shared), config.least_overlap(F.size(union_sketch))
    )
    return pairs.filter(overlap >= min_overlap).select("a", "b")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            _alias_pair_side(shingle_sets.drop("crowded"), side, "size", "values"), side
        )
    overlap = F.size(F.array_intersect("values_a", "values_b"))
    is_match = config.is_enough(overlap, F.col("size_a"), F.col("size_b"))
    return stored(pairs.filter(is_match).select("a", "b"))


def _compute_full_shingle_sets(
    docs: DataFrame, sketches: DataFrame, candidate_nodes: DataFrame, width: int
) -> DataFrame:
    """Rehash the texts of ``candidate_nodes``, keeping all shingle hashes."""
    keys = broadcast_if_small(
        sketches.select("node", "key").join(candidate_nodes, "node")
    )
    texts = docs.select(row_key(), "text").join(keys, "key").dropDuplicates(["node"])
    hashed = texts.select("node", "crowded", _minhash_sketch(width, None))
    return stored(hashed.select("node", "crowded", "set.size", "set.values"))


def _star_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node with the most central node across its posting lists.

    Centrality is the fraction of a node's set that it shares with other nodes.
    """
    centrality = F.struct((F.col("left") / F.col("size")).alias("share"), F.col("node"))
    scored = postings.withColumn(
        "own", F.max(centrality).over(Window.partitionBy("node"))
    )
    leaders = stored(scored.groupBy("value").agg(F.max("own").alias("leader")))
    candidates = postings.join(leaders, "value").filter("leader.node != node")
    return candidates.groupBy(F.col("node").alias("b")).agg(
        F.max("leader")["node"].alias("a")
    )


def _find_cross_component_members(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of lists spanning components. ``stray`` flags those outside a list's largest."""
    members = stored(assign_component_labels(postings, components, "node", "component"))
    component_sizes = members.groupBy("value", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    spanning_lists = (
        component_sizes.groupBy("value")
        .agg(largest, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    group_key = F.struct("size", "left", F.expr("component != largest AS stray")).alias(
        "kind"
    )
    return stored(
        members.join(stored(spanning_lists), "value").select(
            "value", "node", "component", group_key
        )
    )


def _find_compatible_member_groups(
    members: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Pair the groups in each posting list that could match. ``kind_a`` is always a ``stray`` group.

    Whether two members could match depends only on their ``size`` and ``left``, so one comparison
    can prune a million pages that share a template but each have too much unique text.
    """
    groups = members.groupBy("value", "kind").count()
    minority_groups = groups.filter("kind.stray").selectExpr("value", "kind AS kind_a")
    shards_expr = f"ceil(count / {_SHARD_MEMBERS}) AS shards"
    group_pairs = minority_groups.join(
        groups.selectExpr("value", "kind AS kind_b", shards_expr), "value"
    )
    max_overlap = F.least("kind_a.left", "kind_b.left")
    return stored(
        group_pairs.filter(
            config.is_enough(max_overlap, F.col("kind_a.size"), F.col("kind_b.size"))
        )
    )


def _unsettled_pairs(members: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Pair unconnected members of compatible groups, salting large groups to limit join skew."""
    side_cols = ("kind", "component")
    shard_counts = group_pairs.select("value", "kind_b", "shards").distinct()
    members_a = _alias_pair_side(members, "a", *side_cols).join(
        group_pairs, ["value", "kind_a"]
    )
    members_a = members_a.withColumn(
        "shard", F.expr("explode(sequence(0L, shards - 1))")
    )
    members_b = _alias_pair_side(members, "b", *side_cols).join(
        shard_counts, ["value", "kind_b"]
    )
    members_b = members_b.withColumn("shard", F.pmod(F.xxhash64("b"), "shards"))
    pairs = members_a.join(members_b.hint("merge"), ["value", "kind_b", "shard"])
    dedup_condition = "NOT kind_b.stray OR component_a < component_b"
    return stored(pairs.filter(dedup_condition).select("a", "b").distinct())


def _components(
    docs: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    min_overlap = F.least(
        F.lit(config.least_shared), config.least_overlap(F.col("size"))
    )
    postings = _build_inverted_index(sketches, min_overlap).select("value", "node")
    list_lengths = postings.groupBy("value").count()
    hot_keys = broadcast_if_small(
        list_lengths.filter(F.col("count") > config.longest_paired_list)
    )
    short_lists = postings.join(hot_keys, "value", "anti")
    overlaps = (
        _alias_pair_side(short_lists, "a")
        .join(_alias_pair_side(short_lists, "b"), "value")
        .filter("a < b")
    )
    pairs = stored(_plausible(overlaps.select("a", "b").distinct(), sketches, config))

    paired_nodes = pairs.select(
        F.explode(F.array("a", "b")).alias("node"), F.lit(False).alias("crowded")
    )
    hot_key_nodes = postings.join(hot_keys, "value", "semi").select(
        "node", F.lit(True).alias("crowded")
    )
    candidate_nodes = (
        paired_nodes.union(hot_key_nodes)
        .groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
    )
    shingle_sets = _compute_full_shingle_sets(
        docs, sketches, candidate_nodes, config.shingle_words
    )

    exact_postings = _build_inverted_index(
        shingle_sets.filter("crowded"), config.least_overlap(F.col("size"))
    )
    star_pairs = _plausible(_star_pairs(exact_postings), sketches, config)
    components = connected_components(
        _verify_pairs(pairs.union(star_pairs), shingle_sets, config)
    )

    members = _find_cross_component_members(exact_postings, components)
    group_pairs = _find_compatible_member_groups(members, config)
    if group_pairs.isEmpty():
        return components
    remaining_pairs = _unsettled_pairs(members, group_pairs)
    new_edges = _verify_pairs(
        _plausible(remaining_pairs, sketches, config), shingle_sets, config
    )
    return connected_components(components.toDF("a", "b").union(new_edges))


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and join ``key`` per row.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms
    one shingle, and a text without words matches nothing. Each component is labeled with its
    smallest id, and that document is kept. Rows with duplicate ids are evaluated by their own text.
    A row with a null id is kept unless its component contains a row with a non-null id.

    A null text has no words, and long texts are never truncated. A similarity exactly at the
    threshold counts as a match. Other columns are not read, and empty input produces no groups.
    """
    hashed = docs.select(
        row_key(), _minhash_sketch(config.shingle_words, config.sketch_size)
    )
    rows = stored(
        hashed.select(F.monotonically_increasing_id().alias("row"), "key", "set.*")
    )
    rows = _with_node_ids(rows)
    sketches = rows.filter("row = node AND size > 0").select(
        "node", "key", "size", "values"
    )

    components = _components(docs, sketches, config)
    members = stored(
        assign_component_labels(
            rows.select("key", "size", "node"), components, "node", "node"
        )
    )
    component_ids = stored(
        members.groupBy("node").agg(F.min("key.doc_id").alias("component_id"))
    )
    return members.join(component_ids, "node").select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("key.doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, deduplicated by row key."""
    key_counts = near_duplicate_groups(docs, config).groupBy("key", "kept").count()
    flagged_keys = broadcast_if_small(key_counts.filter("NOT kept OR count > 1"))
    deduplicated = pack_documents(docs).join(flagged_keys, "key", "anti")
    repeated_keys = flagged_keys.filter("kept")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            pack_documents(docs)
            .join(repeated_keys, "key", "semi")
            .dropDuplicates(["key"])
        )
    return unpack_documents(deduplicated)
