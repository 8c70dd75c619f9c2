"""Test that Viterbi encoding matches the sentencepiece library and that decoding reverses it."""

import struct
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skytally.llm import queries
from skytally.llm.batches import WordCache, Words
from skytally.llm.inputs import get_tokenizer_path
from skytally.llm.pieces import PieceCodec, SentencePiece
from tests.comparing import rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    needs_tokenizers,
    generate_text,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_tokenizer_path(queries.PIECE_MODEL)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build the protobuf bytes of a synthetic unigram model with the given piece scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = b"".join(encode_piece(*entry) for entry in scores.items())
    return (
        encode_piece("<unk>", 0, piece_type=2)
        + pieces
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_bpe_ids_match_sentencepiece_on_adversarial_texts(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = Random(2)
    pieces = [processor.id_to_piece(i) for i in range(259, processor.get_piece_size())]
    pieces += [" ", "  ", "\n", "-", "=", "𝔘"] * 3000
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        char * n + suffix for char in " -=.a" for n in range(40) for suffix in ("", "a")
    ]
    assert PieceCodec(model_path).encode(
        pa.array(texts)
    ).to_pylist() == processor.encode(texts)


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng = Random(3)
    stems = [
        "".join(letters) for n in (1, 2, 3) for letters in product("abé", repeat=n)
    ]
    pieces = [
        "▁",
        *stems[:3],
        *rng.sample(stems[3:], 20),
        *("▁" + s for s in stems[:8]),
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    )
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("aabbéé  ?", k=20)) for _ in range(500)]
    actual = PieceCodec(path).encode(pa.array(texts)).to_pylist()
    for ids, expected in zip(actual, processor.encode(texts)):
        # Ignore order: segmentations with the same pieces are equally likely.
        assert sorted(ids) == sorted(expected) and processor.decode(
            ids
        ) == processor.decode(expected)


def test_edge_case_rows_round_trip_exactly(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, "One", generate_text(1, 400_000), "xy" * 4000]
    model = SentencePiece(spark, model_path)
    encoded = model.encode(
        with_conflicting_columns(make_corpus(spark, texts, ids=[None] * len(texts)))
    )
    actual = rows(encoded.withColumn("back", model.decode(F.col("ids"))))
    processor = SentencePieceProcessor(model_file=model_path)
    assert [row["back"] for row in actual] == [text or "" for text in texts]
    assert [row["ids"] for row in actual] == processor.encode(
        [text or "" for text in texts]
    )
    assert all(
        row["n_tokens"] == len(row["ids"]) and row["odd.name"] == "kept"
        for row in actual
    )
    assert model.encode(make_corpus(spark, [])).isEmpty()
    invalid_ids = spark.sql("VALUES (array(1, -1, NULL, 99999, 2)), (NULL) AS t(ids)")
    assert values(invalid_ids.select(model.decode(F.col("ids")))) == [
        ("",),
        ("⁇  ⁇  ⁇ ",),
    ]


def test_word_cache_eviction_does_not_change_results():
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, max_bytes=2000)
    for seed in range(20):
        texts = [generate_text(seed, 100), "", generate_text(seed + 1, 3)]
        expected = [list(text.replace(" ", "").encode()) for text in texts]
        assert cache.ids(Words.split(pa.array(texts))).to_pylist() == expected


def test_query_encodes_every_document(spark, sample_dir, model_path):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = (
        queries.sentence_pieces(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["ids"] == SentencePieceProcessor(model_file=model_path).encode(texts)
    assert all(actual["round_trip"])
