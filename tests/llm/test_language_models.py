"""Test PPM and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm import queries
from skytally.llm.frames import stored
from skytally.llm.ppm import PpmModel, TrieLevel
from skytally.llm.sql import load_duckdb_sql
from skytally.llm.unigram import UnigramModel
from tests.comparing import assert_results_equal, run_duckdb_sql, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = [
    generate_text(1, 300),
    generate_text(2, 200),
    generate_text(2, 200),
    "abracadabra",
    None,
]


def context_symbol_pairs(text: str | None, order: int):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return ((data[i - order : i], data[i]) for i in range(order, len(data)))


def reference_ppm(training_texts: list, text: str | None, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    log10_p = 0.0
    for context, symbol in (
        event for doc in training_texts for event in context_symbol_pairs(doc, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1
    for (context, symbol), frequency in Counter(
        context_symbol_pairs(text, order)
    ).items():
        probability, excluded = 1.0, set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            denominator = sum(
                n for candidate, n in counts.items() if candidate not in excluded
            ) + len(counts)
            probability *= (counts[symbol] or len(counts)) / denominator
            if counts[symbol]:
                break
            excluded.update(counts)
        else:
            probability /= 256 - len(excluded)
        log10_p += frequency * math.log10(probability)
    return log10_p


@pytest.mark.parametrize(("order", "max_broadcast"), [(4, 300), (2, 0)])
def test_ppm_matches_reference_implementation(spark, order, max_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        "ABRAcadabro",
        generate_text(1, 300),
        generate_text(3, 50_000),
        "One",
        "One",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]
    model = PpmModel.train(
        with_conflicting_columns(make_corpus(spark, TRAINING_TEXTS)), order
    )
    scores = model.score(
        with_conflicting_columns(make_corpus(spark, texts, ids)), max_broadcast
    )
    expected = [reference_ppm(TRAINING_TEXTS, text, order) for text in texts]
    assert [score for _, score in values(scores, "doc_id", "log10_p")] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("context", [b"ab", b"ra", b"zb", b"zz"])
def test_probabilities_sum_to_one_with_exclusion(context):
    events = np.array(
        [int.from_bytes(c) * 256 + s for c, s in context_symbol_pairs("abracadabra", 2)]
    )
    trie = None
    for _ in range(3):
        trie = TrieLevel(events, np.ones_like(events), trie)
    next_byte_events = int.from_bytes(context) * 256 + np.arange(256)
    assert sum(10 ** trie.log10_p(next_byte_events)) == pytest.approx(1)


def test_training_and_scoring_handle_empty_corpus(spark):
    empty_docs = make_corpus(spark, [])
    docs = make_corpus(spark, ["a b", None])
    ppm = PpmModel.train(empty_docs)
    assert values(ppm.score(docs), "bits_per_byte") == [(pytest.approx(8),)] * 2
    assert ppm.score(empty_docs).isEmpty()
    unigram_scores = UnigramModel.train(empty_docs).score(docs)
    assert values(unigram_scores, "n_events", "n_known", "log10_p") == [
        (1, 0, 0.0),
        (3, 0, 0.0),
    ]


def test_unigram_scores_rare_words_beyond_broadcast_limit(spark):
    model = UnigramModel.train(make_corpus(spark, ["a A a b", "Ä"]))
    scores = model.score(make_corpus(spark, ["a\tB ä"]), max_broadcast=1)
    expected = math.log10(3.1 * 1.1 * 0.1 * 2.1 / 7.5**4)
    assert values(scores, "n_events", "n_known", "log10_p") == [
        (4, 3, pytest.approx(expected))
    ]


def test_query_matches_duckdb_baseline_and_compresses_held_out_text(
    spark, sample_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    ids = pq.read_table(tmp_path / "documents.parquet")["doc_id"].to_pylist()
    folds = {
        "doc_id": ids,
        "held_out": [zlib.crc32(str(i).encode()) % 10 == 0 for i in ids],
    }
    pq.write_table(pa.table(folds), tmp_path / "folds.parquet")

    scores = stored(queries.language_model_scores(spark, sample_dir))
    expected = run_duckdb_sql(tmp_path, load_duckdb_sql("unigram_scores"))
    assert_results_equal(scores.drop("score", "bits_per_byte"), expected)
    assert 1 < np.median(values(scores.filter("held_out"), "bits_per_byte")) < 3
