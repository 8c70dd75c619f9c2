"""Arrow and NumPy helpers for batch processing inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skytally.llm.frames import text_or_empty

# Approximate amount of text processed at once. Bounds task memory regardless of Spark's batch size.
SLICE_SIZE = 2 << 20


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split items into contiguous slices whose ``sizes`` sum to roughly ``target_size``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``func`` to a string or array column as an Arrow UDF, in slices of bounded size."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in slice_by_size(get_value_lengths(batch))
            )

    # Mark the UDF nondeterministic so the optimizer does not rerun it in a filter on its result.
    return apply.asNondeterministic()(column)


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the offset of each string."""
    joined = pc.binary_join(
        build_list_array([0, len(strings)], strings.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), sizes_to_offsets(
        get_value_lengths(strings)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    positions = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == keys, positions, -1)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.cast(pa.string()).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        non_empty = get_value_lengths(words) > 0
        return cls.of(
            words.filter(non_empty),
            sizes_to_offsets(non_empty)[sizes_to_offsets(get_value_lengths(parts))],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, in order."""
        return hash_strings(self.distinct)[self.codes]


class WordCache:
    """A size-bounded cache of token ids per word. Words are only encoded on a cache miss."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 64 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def ids(self, words: Words) -> pa.ListArray:
        """Return a list of token ids for each text."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_newer_half()
        entries = self._entries_for(words.distinct)
        token_ids = self._ids.take(entries).take(words.codes)
        return build_list_array(
            sizes_to_offsets(get_value_lengths(token_ids))[words.offsets],
            token_ids.flatten(),
        )

    def _entries_for(self, unique_words: pa.Array) -> np.ndarray:
        hashes = hash_strings(unique_words)
        order = np.argsort(hashes)
        positions = find(self._sorted_hashes, hashes[order])
        candidates = order[positions >= 0]
        candidate_entries = self._entries[positions[positions >= 0]]
        is_hit = np.asarray(
            pc.equal(unique_words.take(candidates), self._words.take(candidate_entries))
        )
        entries = np.full(len(unique_words), -1)
        entries[candidates[is_hit]] = candidate_entries[is_hit]

        misses = order[entries[order] < 0]
        if len(misses):
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(unique_words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, unique_words.take(misses)])
            insert_positions = self._sorted_hashes.searchsorted(hashes[misses])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, insert_positions, hashes[misses]
            )
            self._entries = np.insert(self._entries, insert_positions, entries[misses])
        return entries

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        half = len(self._words) // 2
        self._words, self._ids = self._words[:half], self._ids[:half]
        keep_mask = self._entries < half
        self._sorted_hashes, self._entries = (
            self._sorted_hashes[keep_mask],
            self._entries[keep_mask],
        )
