"""Stored tokens can be read back by key and match the tokenizer's output."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skytally.llm import queries
from skytally.llm.inputs import get_tokenizer_path
from skytally.llm.perfect_hash import PerfectHash
from skytally.llm.token_store import (
    TextEncoder,
    TokenStore,
    read_token_store,
    write_token_store,
)
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    needs_tokenizers,
    generate_text,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers


def encode_texts(
    texts: list, tokenizer_name: str = queries.WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def build_token_store(docs, path: Path, end_id: int = 2) -> TokenStore:
    return write_token_store(
        docs, str(path), get_tokenizer_path(queries.WORD_TOKENIZER), end_id
    )


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count) * -(2**40) + 7
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 100 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 5, 4]))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_output(name):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " ",
        "a 's <|endoftext|>x < |endoftext|>",
        "x" * 5000,
    ]
    encoder = TextEncoder(get_tokenizer_path(name))
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(texts, name)


def test_edge_case_rows_are_stored_in_order_and_retrieved_by_key(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "twice", "twice", "nameless"]
    doc_ids = [-(2**63), *range(-3, len(texts) - 7), 2**63 - 1, 2**63 - 1, None]
    expected = [[*tokens, 2] for tokens in encode_texts(texts)]
    path = tmp_path / "token store"
    build_token_store(
        with_conflicting_columns(make_corpus(spark, texts[::-1], doc_ids[::-1])), path
    )

    store = TokenStore.open(str(path))
    payload = b"".join((path / name).read_bytes() for name in store.shard_files if name)
    assert np.frombuffer(payload, "<u2").tolist() == sum(expected, [])
    assert [store.get(doc_id).tolist() for doc_id in doc_ids[:-1]] == expected[:-1]
    assert all(store.get(unknown_id) is None for unknown_id in range(100, 400))
    result_df = read_token_store(
        store, make_corpus(spark, [None] * 4, [None, 999, -3, -3])
    )
    assert values(result_df) == [(-3, 1, 1, b"\x02\0\0\0")] * 2
    with pytest.raises(FileExistsError):
        build_token_store(make_corpus(spark, []), path)


def test_supports_empty_stores_and_token_ids_above_uint16(spark, tmp_path):
    empty_store = build_token_store(make_corpus(spark, []), tmp_path / "empty")
    assert (
        empty_store.get(0) is None
        and read_token_store(empty_store, make_corpus(spark, ["a"])).isEmpty()
    )
    wide_id_store = build_token_store(
        make_corpus(spark, [""]), tmp_path / "wide", end_id=70_000
    )
    assert wide_id_store.get(0).tolist() == [70_000]


def test_query_reads_all_documents_from_multiple_shards(spark, sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    token_ids = [
        np.array([*tokens, 2], "<u4") for tokens in encode_texts(table["text"])
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = values(queries.token_shards(spark, sample_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == list(
        zip(table["doc_id"], offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )
