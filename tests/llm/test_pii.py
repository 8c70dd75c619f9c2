"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pyarrow.parquet as pq

from skytally.llm import queries
from skytally.llm.pii import detect_pii, redact
from tests.comparing import rows, values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts) -> list[list[dict]]:
    return [
        row["spans"]
        for row in rows(detect_pii(make_corpus(spark, texts)).sort("doc_id"))
    ]


def test_basic_pii_types_match_reference_regexes(spark):
    fragments = [
        *"a@b.cc _ @ . - + 0 7 25 256 ( ) é 🛫 x 1.2.3.4 000000000000255.1.1.1 test".split(),
        *(" ", "\n", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199"),
    ]
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=25)) for _ in range(400)
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        basic_spans = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_RULES
        ]
        assert basic_spans == reference_spans(text)


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "to DE89 3704 0044 0532 0130 00.": [("iban", 0.85)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "my SSN is 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "(555) 010-0199 is the fax": [("landline", 0.6)],
        "server 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
        "server" + " " * 50 + "10.0.0.1": [("ip", 0.75)],
    }
    actual = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in collect_pii_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.cc" * 20_000,
    ]
    digit_spans, letter_spans, long_domain_spans, repeated_email_spans = (
        collect_pii_spans(spark, texts)
    )
    assert (digit_spans, letter_spans, [span["end"] for span in long_domain_spans]) == (
        [],
        [],
        [200_003],
    )
    assert [span["start"] for span in repeated_email_spans] == list(
        range(2, 160_000, 8)
    )
    assert values(redact(make_corpus(spark, texts[3:])), "text") == [
        ("é <EMAIL>" * 20_000,)
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "🛫 a@b.cc﻿ x1.2.3.4@host.org, 10.0.0.1",
        "a@b.cc",
        "a@b.cc",
    ]
    docs = with_conflicting_columns(make_corpus(spark, texts, ids=[None] * len(texts)))
    redacted = rows(redact(docs))
    expected_texts = [
        *EDGE_CASE_TEXTS,
        "🛫 <EMAIL>﻿ <EMAIL>, <IP>",
        "<EMAIL>",
        "<EMAIL>",
    ]
    assert redacted == [
        row | {"text": text} for row, text in zip(rows(docs), expected_texts)
    ]
    assert detect_pii(docs).columns == docs.columns
    assert (
        redact(make_corpus(spark, [])).isEmpty() and collect_pii_spans(spark, []) == []
    )


def test_query_counts_and_hashes_spans_for_every_document(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = rows(queries.personal_data(spark, sample_dir))
    for text, row in zip(
        texts, sorted(actual, key=lambda row: row["doc_id"]), strict=True
    ):
        spans = reference_spans(text)
        hash_input = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(hash_input.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_RULES
        )
