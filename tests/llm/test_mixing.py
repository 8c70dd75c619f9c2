"""Test that source mixing meets its targets, caps repetition and is deterministic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.mixing import (
    fixed_weights,
    mix_sources,
    permute_index,
    cyclic_weights,
)
from tests.comparing import rows, values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns


def totals_by_source(usage) -> dict:
    totals = usage.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    return {source: metrics for source, *metrics in values(totals)}


@pytest.fixture(scope="module")
def docs(spark):
    """Build four sources of 10, 200, 790 and 1000 words, with every word unique."""
    sizes_by_source = {"B": [10], "a": [20] * 10, "é": [700, 90], None: [5] * 200}
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    texts = [
        " ".join(f"{i}.{n}" for n in range(size))
        for i, (_, size) in enumerate(doc_specs)
    ]
    return with_conflicting_columns(
        make_corpus(spark, texts, sources=[source for source, _ in doc_specs])
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, cyclic_weights([5, 2, 1]), block_words=16, shard_blocks=30)


def test_source_shortfall_is_redistributed(mixture):
    assert totals_by_source(mixture.usage()) == {
        "B": [10, 30.0, 30],
        "a": [200, 492.5, 493],
        "é": [790, 246.25, 246],
        None: [1000, 1231.25, 1231],
    }


def test_blocks_and_documents_contain_same_words(docs, mixture):
    blocks = rows(mixture.blocks())
    documents = mixture.documents()
    word_counts = Counter(word for block in blocks for word in block["text"].split())
    assert word_counts == Counter(
        word for (text,) in values(documents, "text") for word in text.split()
    )
    assert word_counts.total() == 2000 and documents.columns == docs.columns
    assert all(len(block["text"].split()) == block["n_words"] <= 16 for block in blocks)
    assert sum(block["n_words"] < 16 for block in blocks) <= 3 + 3 + 1 + 2

    source_a_counts = [word_counts[f"{i}.{n}"] for i in range(1, 11) for n in range(20)]
    assert set(source_a_counts) == {2, 3}
    for shard in {block["shard"] for block in blocks}:
        shard_blocks = [block for block in blocks if block["shard"] == shard]
        assert sorted(block["slot"] for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert len({block["source"] for block in shard_blocks}) > 1


def test_mixture_is_independent_of_partitioning(docs, mixture):
    repartitioned_mixture = mix_sources(
        docs.repartition(5), cyclic_weights([5, 2, 1]), block_words=16, shard_blocks=30
    )
    assert values(repartitioned_mixture.usage()) == values(mixture.usage())


def test_slots_are_never_broadcast(mixture, capsys):
    mixture.stretches.explain()
    joins = re.findall(r"(\w+Join) \[pool#\d+, block#", capsys.readouterr().out)
    assert joins == ["SortMergeJoin"]


def test_permutations_contain_every_index_once(spark):
    indexes = spark.sql(
        "SELECT size, seed, explode(sequence(0, size - 1)) AS i"
        " FROM VALUES (1L, 0), (2L, 0), (97L, 0), (100L, 0), (100L, 1) AS t(size, seed)"
    )
    permutations = {}
    permuted_index = permute_index(F.col("i"), F.col("size"), F.col("seed"))
    for size, seed, _, position in values(indexes.withColumn("place", permuted_index)):
        permutations.setdefault((size, seed), []).append(position)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert list(range(100)) != permutations[100, 0] != permutations[100, 1]


def test_mixing_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS[:5], "One", "unwanted"]
    ids = [None] * 6 + [1]
    docs = make_corpus(spark, texts, ids, sources=[None] * 6 + ["other"])
    mixture = mix_sources(docs, fixed_weights({None: 1}), share=10)
    expected_usage = [(0, 0)] * 3 + [(1, 0), (1, 3), (1, 3), (2, 6)]
    assert values(mixture.usage(), "size", "taken") == expected_usage
    assert (
        values(mixture.documents(), "text") == [("  two  Words ",)] * 3 + [("One",)] * 6
    )


def test_empty_corpus_produces_empty_mixture(spark):
    mixture = mix_sources(make_corpus(spark, []), cyclic_weights([1]))
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()


def test_query_allocates_full_word_budget(spark, sample_dir):
    usage = queries.source_mixture(spark, sample_dir).cache()
    sizes, targets, sampled_counts = zip(*totals_by_source(usage).values())
    assert sum(targets) == pytest.approx(
        sum(sizes)
    ) and sampled_counts == pytest.approx(targets, abs=0.5)
    assert usage.filter("taken > 3 * size").isEmpty()
