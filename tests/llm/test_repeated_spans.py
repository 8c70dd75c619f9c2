"""Later occurrences of a repeated passage are removed, and all other text is preserved."""

import re
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from skytally.llm import queries
from skytally.llm.repeated_spans import SpanRule, remove_repeated_spans, split_sentences
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


def reference_spans(boundaries: list[int]) -> set[tuple[int, int]]:
    """Return the shortest qualifying span in each direction from every sentence boundary."""
    spans = set()
    for i, boundary in enumerate(boundaries):
        for candidates in (
            boundaries[i + 1 : i + 31],
            boundaries[max(i - 30, 0) : i][::-1],
        ):
            for sentence_count, other in enumerate(candidates, start=1):
                if abs(other - boundary) >= (20 if sentence_count >= 3 else 30):
                    spans.add((min(boundary, other), max(boundary, other)))
                    break
    return spans


def reference_bridges(words: list[bytes], spans: set) -> set[tuple[int, int]]:
    covered = {passage for start, stop in spans for passage in range(stop - 50, start)}
    uncovered = set(range(len(words) - 50)) - covered
    starts = (
        min(range(p, p + 22), key=lambda i: xxh3_64_intdigest(words[i]))
        for p in uncovered
    )
    return {(start, start + 30) for start in starts}


def reference_deduplicate(texts: list[str]) -> list[str]:
    """Deduplicate the texts sequentially, tracking every span and bridge seen so far."""
    seen, results = set(), []
    for text in texts:
        sentences = [
            re.findall(r"(?a)\s*\S+\s*", sentence) for sentence in split_sentences(text)
        ]
        words = [
            word.lower().encode().strip() for sentence in sentences for word in sentence
        ]
        boundaries = list(accumulate(map(len, sentences), initial=0))
        spans = reference_spans(boundaries)
        bridges = {
            (a, b): tuple(words[a:b]) for a, b in reference_bridges(words, spans)
        }
        removed = {
            i
            for bounds, bridge in bridges.items()
            if bridge in seen
            for i in range(*bounds)
        }
        for start, stop in sorted(spans):
            if (span := tuple(words[start:stop])) in seen:
                removed.update(range(start, stop))
            seen.add(span)
        seen.update(bridges.values())
        output_words = []
        for boundary, sentence in zip(boundaries, sentences):
            remaining = [
                word for i, word in enumerate(sentence, boundary) if i not in removed
            ]
            output_words += (
                sentence
                if remaining and len(sentence) - len(remaining) <= 3
                else remaining
            )
        results.append("".join(output_words))
    return results


@given(st.text(" \n.!?。\"')a1"))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == (text if text.strip() else "")


def test_sentences_end_at_punctuation_before_whitespace_and_at_line_breaks():
    sentences = [" See 1.5 or a.b. ", '"Why?!" ', "Title\n\n", "霧。", "end"]
    assert split_sentences("".join(sentences)) == sentences


def test_sentences_per_span_depend_on_sentence_length():
    def get_spans(word_counts: list[int]) -> list[tuple[int, int]]:
        boundaries = np.cumsum([0, *word_counts])
        return list(
            zip(
                *boundaries.searchsorted(
                    SpanRule().spans(boundaries, boundaries[[0, -1]])
                )
            )
        )

    assert get_spans([9, 9, 9, 9]) == [(0, 3), (1, 4)]
    assert get_spans([5, 5, 5, 5, 1]) == [(0, 4), (0, 5)]
    assert get_spans([55]) == [(0, 1)] and get_spans([2, 2, 2]) == []


def test_span_rule_rejects_bridge_longer_than_passage():
    with pytest.raises(ValueError):
        SpanRule(ample_words=60)


def test_detects_passages_mid_sentence_and_without_punctuation(spark):
    rng, texts = Random(3), []

    def generate_words(prefix: str, count: int, sentence_length: int) -> list[str]:
        end_flags = (rng.randrange(sentence_length) == 0 for _ in range(count))
        return [
            f"{prefix}{rng.randrange(10**9)}" + "." * is_end for is_end in end_flags
        ]

    for sentence_length in (4, 12, 25, 10**6) * 40:
        passage = generate_words("shared", 51, sentence_length)
        for _ in range(2):
            before, after = (
                generate_words("own", rng.randrange(70), sentence_length)
                for _ in range(2)
            )
            texts.append(" ".join(before + passage + after))
    deduplicated_df = remove_repeated_spans(make_corpus(spark, texts))
    actual = [text for _, text in values(deduplicated_df, "doc_id", "text")]
    assert actual == reference_deduplicate(texts) and actual[::2] == texts[::2]
    for text, remaining in zip(texts[1::2], actual[1::2]):
        assert (
            remaining.count("own") == text.count("own")
            and remaining.count("shared") <= 51 - 20
        )


def test_only_later_occurrences_are_removed(spark):
    passage = generate_text(1, 54) + " "
    long_sentence = generate_text(2, 55).replace(".", "") + ". "
    a, b, c, d, e = (generate_text(seed, 40) + "\n" for seed in range(3, 8))
    long_text = generate_text(9, 200_000)
    stock_phrases = "Yes. No. Thank you. "
    cases = [
        (None, d + passage, d),
        (1, a + passage + long_sentence, a + passage + long_sentence),
        (2, b + passage.upper().replace(" ", "  ") + stock_phrases, b + stock_phrases),
        (3, stock_phrases + long_sentence + c + c, stock_phrases + c),
        (4, e, e),
        (4, e, e),
        (5, long_text, long_text),
        (6, long_text, ""),
        *((10 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)),
    ]
    ids, texts, _ = zip(*cases)
    docs = with_conflicting_columns(make_corpus(spark, texts[::-1], ids[::-1]))
    result_df = remove_repeated_spans(docs)
    assert result_df.columns == [*docs.columns, "removed_sentences", "removed_chars"]
    expected = [
        (i, after, len(before or "") - len(after or "")) for i, before, after in cases
    ]
    assert values(result_df, "doc_id", "text", "removed_chars") == expected
    assert remove_repeated_spans(make_corpus(spark, [])).isEmpty()
    assert values(remove_repeated_spans(make_corpus(spark, [None])), "text") == [
        (None,)
    ]


def test_query_matches_sequential_reference(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = values(queries.repeated_passages(spark, sample_dir), "doc_id", "text")
    assert [text for _, text in actual] == reference_deduplicate(texts) != texts
