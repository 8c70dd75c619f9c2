"""Test that executor-side functions handle Arrow slices containing only empty texts."""

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import near_duplicates, ppm, queries, repeated_spans, unigram
from skytally.llm.batches import slice_by_size
from skytally.llm.inputs import get_tokenizer_path
from skytally.llm.pieces import PieceCodec
from skytally.llm.token_store import TextEncoder
from skytally.llm.toxicity_model import ToxicityModelConfig, ToxicityModel
from tests.llm.corpora import needs_tokenizers

EMPTY_TEXTS_SLICE = pa.array(["before", "", "", "after"])[1:3]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([], []), ([0, 0], [(0, 2)]), ([4, 4, 4, 99, 1], [(0, 3), (3, 4), (4, 5)])],
)
def test_slices_cover_every_item_once(sizes, expected):
    assert [
        (batch.start, batch.stop) for batch in slice_by_size(np.array(sizes, int), 10)
    ] == expected


def test_hashing_and_counting_handle_empty_texts():
    assert [
        len(values) for values in near_duplicates._shingle_sets(EMPTY_TEXTS_SLICE, 5)
    ] == [0, 0]
    assert repeated_spans._hash_spans(
        EMPTY_TEXTS_SLICE, repeated_spans.SpanRule()
    ).to_pylist() == [[], []]
    for events, offsets in (
        unigram._tokenize(EMPTY_TEXTS_SLICE),
        ppm._events(EMPTY_TEXTS_SLICE, 4),
    ):
        assert len(events) == 2 and list(offsets) == [0, 1, 2]


def test_toxicity_model_trains_on_and_scores_empty_texts():
    model = ToxicityModel.train(
        EMPTY_TEXTS_SLICE, np.array([0, 1]), ToxicityModelConfig(steps=2)
    )
    assert model.score(EMPTY_TEXTS_SLICE).field("score").to_pylist() == pytest.approx(
        [0.5, 0.5], abs=0.1
    )


@needs_tokenizers
def test_encoders_handle_empty_texts():
    codec = PieceCodec(get_tokenizer_path(queries.PIECE_MODEL))
    assert (
        codec.encode_and_verify(EMPTY_TEXTS_SLICE).to_pylist()
        == [{"ids": [], "round_trip": True}] * 2
    )
    encoder = TextEncoder(get_tokenizer_path(queries.WORD_TOKENIZER))
    assert encoder.encode(EMPTY_TEXTS_SLICE).to_pylist() == [[], []]
