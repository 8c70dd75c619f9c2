"""Load a SentencePiece model file into lookup arrays for batched segmentation."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from skytally.llm.batches import find, splitmix64_mix

# Strings use a polynomial hash over their hashed code points, modulo 2^64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
NO_PIECE = -1

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_MERGE_CHECK_CACHE_SLOTS = 1_048_573
_KEY_END = 2**19 - 1


def character_hashes(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return splitmix64_mix(code_points.astype(np.uint64) + HASH_BASE)


def _find_last_merge(piece: str, ranks: dict[str, int]) -> list[str]:
    """Return the two symbols that BPE merges into ``piece``, or more if it is unreachable."""
    symbols = list(piece)
    while len(symbols) > 2:
        joined = (a + b for a, b in pairwise(symbols))
        merges = [(ranks[pair], i) for i, pair in enumerate(joined) if pair in ranks]
        if not merges:
            break
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


class PieceModel:
    """A unigram or BPE vocabulary without user-defined symbols.

    The sentencepiece library is used to read the file and normalize text, not for segmentation.
    """

    def __init__(self, path: str):
        self._file = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        processor = self._file
        ids = range(self._file.get_piece_size())
        piece_texts = [processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = {
            piece_texts[i]: i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        # Whether a byte bigram occurs in any piece, indexed by [first byte, second byte].
        self.adjacent = np.zeros((256, 256), bool)
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self.adjacent[pair] = True

        self.unknown = processor.unk_id()
        self.byte_ids = np.array([i for i in ids if processor.is_byte(i)], np.int32)
        self.prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self.surfaces = pa.array(
            [self._surface(i, piece_texts[i]) for i in ids], pa.binary()
        )
        self.lengths = np.array(
            [len(text) if text in pieces else 1 for text in piece_texts]
        )

        scores = np.array([processor.get_score(i) for i in ids])
        # BPE scores are negated merge ranks, whereas unigram scores are log probabilities.
        self.is_bpe = bool(np.all(scores == np.round(scores)))
        if self.is_bpe:
            pieces = self._learn_merges(pieces, scores)
        scores[self.unknown] = scores.min() - _UNKNOWN_PENALTY
        self.scores = np.append(np.zeros(len(ids)) if self.is_bpe else scores, -np.inf)

        powers = HASH_BASE ** np.arange(self.lengths.max() + 1, dtype=np.uint64)
        self._shifts = powers[self.lengths]
        self._hashes = np.zeros(len(ids), np.uint64)
        for piece, i in pieces.items():
            self._hashes[i] = character_hashes(piece) @ powers[len(piece) - 1 :: -1]
        ids_by_hash = np.array(sorted(pieces.values(), key=self._hashes.__getitem__))
        self._sorted_keys = self._hashes[ids_by_hash]
        self._sorted_ids = np.append(ids_by_hash, NO_PIECE)
        # Most substrings are not pieces, so prefilter on the low hash bits to skip the binary search.
        self._key_ends = np.zeros(_KEY_END + 1, bool)
        self._key_ends[self._sorted_keys & _KEY_END] = True

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, replacing its space marker with plain spaces."""
        normalized = map(self._file.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.string()
        )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``NO_PIECE`` if there is no match."""
        piece_ids = np.full(hashes.shape, NO_PIECE)
        is_candidate = self._key_ends[hashes & _KEY_END]
        piece_ids[is_candidate] = self._sorted_ids[
            find(self._sorted_keys, hashes[is_candidate])
        ]
        return piece_ids

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE splits each pair's text into the same two pieces. Results are cached."""
        pair_keys = left * len(self.lengths) + right
        slots = pair_keys % _MERGE_CHECK_CACHE_SLOTS
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = 2 * pair_keys[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no higher-priority merge crosses the boundary between each pair of pieces.

        Undo the merges next to the boundary, latest first. BPE breaks rank ties leftmost first.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.flatnonzero((left != self.unknown) & (right != self.unknown))
        left = left[pending]
        right = right[pending]
        rank_limit = self._ranks[NO_PIECE]
        while len(pending):
            merged_ids = self.probe(
                self._hashes[left] * self._shifts[right] + self._hashes[right]
            )
            would_merge = self._ranks[merged_ids] < rank_limit
            is_separate[pending[would_merge]] = False
            unresolved = ~would_merge & (
                np.maximum(self._ranks[left], self._ranks[right]) >= 0
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = self._ranks[left] > self._ranks[right]
            rank_limit = np.where(undo_left, self._ranks[left], self._ranks[right] + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
        return is_separate

    def _learn_merges(
        self, pieces: dict[str, int], scores: np.ndarray
    ) -> dict[str, int]:
        """Record the rank and two parts of each merged piece. Return the pieces reachable by BPE."""
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[i] for piece, i in pieces.items()}
        self._ranks = np.append(np.full(len(scores), -1), len(scores) + 1)
        self._parts = np.full((len(scores), 2), self.unknown)
        self._verdicts = np.full(_MERGE_CHECK_CACHE_SLOTS, -1)
        merges = {piece: _find_last_merge(piece, ranks) for piece in pieces}
        for piece, parts in merges.items():
            if len(parts) == 2:
                self._ranks[pieces[piece]] = ranks[piece]
                self._parts[pieces[piece]] = [pieces[part] for part in parts]
        if np.any(self._ranks[self._parts].max(axis=1) > self._ranks[:-1]):
            raise ValueError(
                "The model ranks a piece before one of the pieces that it is made of"
            )
        return {piece: i for piece, i in pieces.items() if len(merges[piece]) <= 2}

    def _surface(self, piece_id: int, piece_text: str) -> bytes:
        if self._file.is_byte(piece_id):
            return bytes.fromhex(piece_text[3:5])
        if self._file.is_unknown(piece_id):
            return " ⁇ ".encode()
        return b"" if self._file.is_control(piece_id) else piece_text.encode()
