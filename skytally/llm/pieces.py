"""SentencePiece encoding with a batched Viterbi search, and decoding.

The distinct words in a batch of texts are sorted by length and processed in lockstep, one character
per step, so words of equal length finish together. Each step hashes every substring ending at that
position, looks it up in the model's sorted piece keys, and stores each word's best last piece as a
backpointer.

A unigram model scores a path by its pieces' log probabilities. BPE has no such scores, but its
segmentation is the only one in which every adjacent pair of pieces is also the BPE segmentation of
their concatenation (Berglund and van der Merwe, 2023). For a BPE model all other transitions score
negative infinity, so the same search returns exactly the same ids as the sentencepiece library.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.batches import (
    WordCache,
    Words,
    get_utf8_buffers,
    apply_in_slices,
    build_list_array,
    sizes_to_offsets,
    slice_by_size,
    broadcast_with_code,
    get_value_lengths,
    valid_utf8_text,
)
from skytally.llm.frames import with_struct_fields
from skytally.llm.piece_model import HASH_BASE, NO_PIECE, PieceModel, character_hashes

_CHARACTERS_PER_SEARCH = 1 << 18
_CACHE_BYTES = 24 << 20


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _words(model: PieceModel, normalized: pa.Array) -> Words:
    """Split texts at boundaries that no piece can cross, e.g. before a space or after a newline.

    This also produces short words for scripts that are written without spaces.
    """
    data, offsets = get_utf8_buffers(normalized)
    is_boundary = np.zeros(len(data) + 1, bool)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary[1:-1] = ~model.adjacent.take(byte_pairs) & _is_utf8_start_byte(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Words.of(words, boundaries.searchsorted(offsets))


def _backpointers(
    model: PieceModel, char_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return, for each character, the last piece on the best path from its word's start through it."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    max_piece_len = model.lengths.max()
    backpointers = np.empty(len(char_hashes), np.int64)

    # Column j tracks the last max_piece_len - j characters: their hash and the best preceding path.
    hashes = np.zeros((len(starts), max_piece_len), np.uint64)
    scores = np.zeros((len(starts), max_piece_len))
    prev_pieces = np.full((len(starts), max_piece_len), model.unknown)
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
    for step, n_active in enumerate(active_counts.tolist()):
        hashes = hashes[:n_active]
        scores = scores[:n_active]
        prev_pieces = prev_pieces[:n_active]
        positions = starts[:n_active] + step
        window = slice(max(max_piece_len - 1 - step, 0), max_piece_len)
        hashes[:, :-1] = hashes[:, 1:] * HASH_BASE
        hashes[:, -1] = 0
        hashes += char_hashes[positions, None]

        pieces = model.probe(hashes[:, window])
        pieces[pieces[:, -1] == NO_PIECE, -1] = model.unknown
        path_scores = scores[:, window] + model.scores[pieces]
        if model.is_bpe:
            found = pieces != NO_PIECE
            allowed = model.can_follow(prev_pieces[:, window][found], pieces[found])
            path_scores[found] = np.where(allowed, 0, -np.inf)

        best = np.arange(n_active), path_scores.argmax(axis=1)
        scores[:, :-1], prev_pieces[:, :-1] = scores[:, 1:], prev_pieces[:, 1:]
        scores[:, -1] = path_scores[best]
        prev_pieces[:, -1] = backpointers[positions] = pieces[best]
    return backpointers


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode each word as ids, with byte fallback for unknown characters if the model has it."""
    data, byte_offsets = get_utf8_buffers(words)
    is_char_start = _is_utf8_start_byte(data)
    byte_to_char_offset = sizes_to_offsets(is_char_start)
    offsets = byte_to_char_offset[byte_offsets]
    backpointers = _backpointers(
        model, character_hashes(data.tobytes().decode()), offsets
    )

    ids_by_char = np.full(len(backpointers), NO_PIECE, np.int32)
    first, last = offsets[:-1], offsets[1:] - 1
    while len(last):
        ids_by_char[last] = backpointers[last]
        last = last - model.lengths[backpointers[last]]
        first, last = first[last >= first], last[last >= first]

    ids_by_byte = np.full(len(data), NO_PIECE, np.int32)
    ids_by_byte[is_char_start] = ids_by_char
    if len(model.byte_ids):
        needs_fallback = (ids_by_char == model.unknown)[byte_to_char_offset[1:] - 1]
        ids_by_byte[needs_fallback] = model.byte_ids[data[needs_fallback]]
    has_piece = ids_by_byte != NO_PIECE
    return build_list_array(
        sizes_to_offsets(has_piece)[byte_offsets], ids_by_byte[has_piece]
    )


def _collapse_unknown_runs(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    flat_ids = ids.flatten().to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = np.append(
        (flat_ids != unknown_id) | (np.roll(flat_ids, 1) != unknown_id), True
    )
    keep_mask[offsets] = True
    return build_list_array(
        sizes_to_offsets(keep_mask)[offsets], flat_ids[keep_mask[:-1]]
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays. Each worker reuses one instance and its word cache."""

    def __init__(self, model_path: str):
        self._model = PieceModel(model_path)
        self._cache = WordCache(self._segment, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        model = self._model
        ids = self._cache.ids(_words(model, model.normalize(texts)))
        return (
            ids if len(model.byte_ids) else _collapse_unknown_runs(ids, model.unknown)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        model = self._model
        flat_ids = ids.flatten().fill_null(model.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown
        )
        joined = pc.binary_join(
            build_list_array(
                sizes_to_offsets(get_value_lengths(ids)), model.surfaces.take(flat_ids)
            ),
            b"",
        )
        texts = (text.decode(errors="replace") for text in joined.to_pylist())
        return pa.array(
            [text.removeprefix(model.prefix) for text in texts], pa.string()
        )

    def encode_and_verify(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        round_trip = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    def _segment(self, words: pa.Array) -> pa.ListArray:
        batches = slice_by_size(get_value_lengths(words), _CHARACTERS_PER_SEARCH)
        return pa.concat_arrays(
            [_encode_words(self._model, words[batch]) for batch in batches]
        )


class SentencePiece:
    """Encodes and decodes text with the model at ``model_path``, without a shuffle."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec = broadcast_with_code(spark, PieceCodec(model_path))

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add ``ids`` and ``n_tokens`` to each row independently. Null or empty text has no ids.

        With ``verify``, also decode the ids and add ``round_trip``, which is true if the result
        equals the input text. Texts are never truncated, and ties between paths are broken in
        favour of the longer last piece. Empty input returns an empty result. Existing columns with
        the same names as the added ones are replaced.
        """
        codec, text = self._codec, valid_utf8_text()
        if verify:
            return_type = "ids array<int>, round_trip boolean"
            results = apply_in_slices(
                lambda x: codec.value.encode_and_verify(x), return_type, text
            )
        else:
            ids = apply_in_slices(lambda x: codec.value.encode(x), "array<int>", text)
            results = F.struct(ids.alias("ids"))
        return with_struct_fields(docs, results).withColumn(
            "n_tokens", F.size("ids").cast("long")
        )

    def decode(self, ids: Column) -> Column:
        """Decode each list of ids. The output of :meth:`encode` decodes to the normalised text.

        A null list decodes to an empty string, and a null or out-of-range id to the unknown piece.
        As in the sentencepiece library, a U+2581 in the original text decodes to a space.
        """
        codec = self._codec
        return apply_in_slices(lambda x: codec.value.decode(x), "string", ids)
