"""Test that fingerprint collision rates match the generalised Jaccard similarity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.comparing import rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

BAG_OF_WORDS_PAIRS = [
    ({"a": 1, "b": 1, "c": 1}, {"b": 1, "c": 1, "d": 1}),
    ({"a": 1}, {"a": 2}),
    ({"a": 9, "b": 1}, {"a": 1, "b": 9}),
    ({"a": 30, "b": 3, "c": 2}, {"a": 25, "b": 5, "d": 1}),
    ({"a": 4}, {"b": 4}),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    texts, ids, sides = [], [], []
    for trial in range(100 * len(BAG_OF_WORDS_PAIRS)):
        for side, bag in zip("xy", BAG_OF_WORDS_PAIRS[trial % len(BAG_OF_WORDS_PAIRS)]):
            texts.append(" ".join(f"{word}{trial}" for word in Counter(bag).elements()))
            ids.append(trial)
            sides.append(side)
    fingerprints = compute_fingerprints(
        make_corpus(spark, texts, ids, sides), term_words=1
    )
    pairs = (
        fingerprints.groupBy("doc_id")
        .pivot("source", ["x", "y"])
        .agg(F.first("fingerprint"))
    )
    rates = pairs.groupBy(F.col("doc_id") % len(BAG_OF_WORDS_PAIRS)).agg(
        F.avg(fingerprint_similarity(F.col("x"), F.col("y")))
    )
    for (_, rate), bags in zip(values(rates), BAG_OF_WORDS_PAIRS, strict=True):
        left, right = map(Counter, bags)
        assert rate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.02
        )


def test_edge_case_rows_are_fingerprinted_by_normalised_words(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        long_text,
        long_text + " rare" * 50_000,
        "One",
        "One",
    ]
    ids = [*range(len(texts) - 2), None, None]
    actual = rows(
        compute_fingerprints(with_conflicting_columns(make_corpus(spark, texts, ids)))
    )
    fingerprints = {row["doc_id"]: row["fingerprint"] for row in actual}
    assert len(actual) == len(texts) and all(
        row["odd.name"] == "kept" for row in actual
    )
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {64 * 4}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[None]
    )
    assert (
        fingerprints[4] == fingerprints[8]
        and len(set(fingerprints.values())) == len(fingerprints) - 4
    )
    assert compute_fingerprints(make_corpus(spark, [])).isEmpty()
