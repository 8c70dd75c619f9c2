"""Builders for small test corpora. All texts are synthetic."""

import os
from random import Random

import pytest
from pyspark.sql import DataFrame

from skytally.operators.frames import create_local_df
from skytally.schemas import LONG, STRING, struct

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabulary files",
)

DOCUMENTS = struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "spans score ids n_tokens key doc row node size values results rest sentences body hits "
    "fingerprint term weight pool block target taken set event shard content"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "  two  Words ",
    "no break or\x1cother\x85blanks",
    "ÄÖÜ İß ΣΑΣ é ́x 霧嶺国。𝔘 🛫 ﻿\x00 end",
    "<|endoftext|> <s> it's 1234 ... !?",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of nonsense words. Different seeds share almost no phrases."""
    rng = Random(seed)
    syllables = "ka lo mi nu pe ra si to vu ze an el".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def make_corpus(spark, texts, ids=None, sources=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, source in zip(
            ids, texts, sources or [None] * len(texts), strict=True
        )
    ]
    return create_local_df(spark, rows, DOCUMENTS)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        "'kept' AS `odd.name`",
        *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )
