"""Test that MinHash groups match a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

from skytally.llm import frames, near_duplicates, queries
from skytally.llm.components import connected_components
from skytally.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skytally.llm.sql import load_duckdb_sql
from tests.comparing import assert_results_equal, run_duckdb_sql, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts: list) -> list[tuple]:
    shingle_sets, group_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SHARD_MEMBERS", 2)
    rng = Random(5)
    numbers = [str(n) for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "ONE",
            "two\twords",
            "Ä b",
            "ä b",
            generate_text(0, 60_000),
            generate_text(0, 50_000),
        ),
        # Sharing 3 of 4 shingles exactly meets the Jaccard threshold; 74 of 100 falls short.
        *(
            "a b c d e f g",
            "a b c d e f g h",
            " ".join(numbers[:104]),
            " ".join(numbers[:78]),
        ),
        # A transitive chain in which only adjacent documents match.
        *(" ".join(numbers[start : start + 60]) for start in range(150, 300, 6)),
        # A cluster of edited copies near the threshold, excluding the original.
        *(
            apply_random_edits(generate_text(1, 200), rng.randint(2, 5), rng)
            for _ in range(60)
        ),
        # A shared passage that dominates some documents and is a smaller fraction of others.
        *(f"{generate_text(100 + n, n)} {generate_text(2, 60)}" for n in range(1, 60)),
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(with_conflicting_columns(make_corpus(spark, texts)))
    assert values(groups.drop("key")) == brute_force_groups(texts)


def test_large_clusters_produce_few_candidate_pairs_per_document(spark, monkeypatch):
    rng = Random(6)
    pair_counts = []
    original_filter = near_duplicates._plausible

    def count_and_filter(pairs, *args):
        pair_counts.append(pairs.count())
        return original_filter(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_plausible", count_and_filter)
    duplicate_texts = [
        apply_random_edits(generate_text(1, 150), n % 2, rng) for n in range(1000)
    ]
    overlapping_texts = [
        f"{generate_text(100 + n, 25)} {generate_text(2, 60)}" for n in range(500)
    ]
    groups = near_duplicate_groups(
        make_corpus(spark, duplicate_texts + overlapping_texts)
    )
    assert values(groups.filter("kept"), "doc_id") == [
        (n,) for n in (0, *range(1000, 1500))
    ]
    assert sum(pair_counts) < 1500


def test_templated_pages_are_ruled_out_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_unsettled_pairs")
    # 56 of each page's 71 shingles come from the template: enough to be a candidate, not a match.
    pages = [
        " ".join(f"{n}.{i}" for i in range(15)) + " " + generate_text(2, 60)
        for n in range(500)
    ]
    assert near_duplicate_groups(make_corpus(spark, pages)).filter(
        "kept"
    ).count() == len(pages)


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    ids = [7, 7, 9, None, None, None, 7, 1, 2]
    texts = [a, a, a, a, b, b, c, None, None]
    docs = with_conflicting_columns(make_corpus(spark, texts, ids))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, b), (1, None), (2, None), *sorted([(7, a), (7, c)])]
    assert values(deduplicated, "doc_id", "text") == expected


def test_deduplication_handles_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_minhash_estimate_cutoff_leaves_wide_margin():
    assert (
        MinHashConfig().least_shared
        == 25
        < MinHashConfig(miss_rate=0.01).least_shared
        < 48
    )


def test_graph_contraction_finds_chain_and_star_components(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "if(id < 40, id - 1, 1000) AS b")
    members = {}
    for node, component in values(connected_components(edges, max_local_links=12)):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [list(range(40)), [*range(40, 200), 1000]]


def test_query_matches_duckdb_reference(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, load_duckdb_sql("near_duplicates"))
    assert_results_equal(queries.near_duplicates(spark, sample_dir), expected)
