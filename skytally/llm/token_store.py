"""Token ids as raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a directory with the following files. All binary values are little-endian.

- ``*.ids``: the raw token ids for a range of documents, in ascending ``doc_id`` order, as 16-bit
  integers if the vocabulary fits and as 32-bit integers otherwise.
- ``*.index``: for one hash bucket of document ids, the byte length of a perfect hash function, the
  serialized function, and one ``INDEX_RECORD_DTYPE`` record per slot. Each record has a fingerprint
  used to reject document ids that are not in the store.
- ``manifest.json``: the token id dtype, the ordered shards with their sizes, and the index files.

Tasks write files directly, using a unique name per attempt. The manifest lists only files from
attempts that Spark accepted, and the directory is published with a single rename.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytally.llm import batches
from skytally.llm.batches import (
    WordCache,
    Words,
    build_list_array,
    sizes_to_offsets,
    slice_by_size,
    get_value_lengths,
)
from skytally.llm.frames import stored
from skytally.llm.perfect_hash import PerfectHash
from skytally.sources.folders import Folder

# Offsets and lengths are measured in tokens, not bytes.
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)

_LOCATION_SCHEMA = "doc_id long, shard int, offset long, length int"
_MAX_BUCKET_KEYS = 1_000_000
_WORDS_PER_CALL = 2048


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(url).scheme in ("", "file"):
        return fs.LocalFileSystem(), str(Path(url.removeprefix("file:")).absolute())
    return fs.FileSystem.from_uri(url)


def _open_input_file(url: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(url)
    return filesystem.open_input_file(path)


def _open_output_stream(url: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(url)
    return filesystem.open_output_stream(path)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets)).alias("bucket")


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys with a bijective function, so lookups have no false positives."""
    return batches.splitmix64_mix(keys.view(np.uint64))


def _iter_sorted_groups(
    partition: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into ``(value, rows)`` groups. Batches must be sorted by ``column``."""
    for batch in partition:
        values, starts, sizes = np.unique(
            batch[column], return_index=True, return_counts=True
        )
        yield from zip(values.tolist(), map(batch.slice, starts, sizes))


class TextEncoder:
    """Wraps a ``tokenizers.Tokenizer`` to encode without special tokens, padding or truncation."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        # A tokenizer that uses an end-of-word suffix and ignores whitespace encodes each word
        # independently, so its output can be cached per word.
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        spaced_ids, plain_ids = self._whole(pa.array([" a \t\n b ", "a b"]))
        self._cache = (
            WordCache(self._each_word)
            if word_suffix and spaced_ids == plain_ids
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._cache.ids(Words.split(texts)) if self._cache else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _each_word(self, words: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            tokens = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(chunk)
            )
            encoded_chunks.append(
                build_list_array(
                    sizes_to_offsets(sizes), np.array(tokens.ids, np.int32)
                )
            )
        return pa.concat_arrays(encoded_chunks)


@dataclass
class TokenStore:
    """Reader for an existing token store. ``get`` does not require a Spark session."""

    path: str
    id_type: str
    shard_files: list[str | None]
    shard_sizes: list[int]
    index_files: list[str | None]
    _functions: dict[int, tuple[PerfectHash, int]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        with _open_input_file(f"{path}/manifest.json") as manifest:
            return cls(path, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        Takes one read for the index record and one for the token ids.
        """
        key = np.array([doc_id], "<i8")
        spark_hash = int.from_bytes(
            xxhash.xxh64_digest(key.tobytes(), seed=42), signed=True
        )
        _, records = self._records(spark_hash % len(self.index_files), key)
        if not len(records):
            return None
        _, offset, shard, length = records.item()
        with _open_input_file(f"{self.path}/{self.shard_files[shard]}") as file:
            return self._ids(file, offset, length)

    def look_up(self, partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the locations of the document ids found. Input must be sorted by bucket."""
        for bucket, rows in _iter_sorted_groups(partition, "bucket"):
            keys, records = self._records(bucket, rows["doc_id"].to_numpy())
            locations = {name: records[name] for name in ("shard", "offset", "length")}
            yield pa.record_batch({"doc_id": keys} | locations)

    def fetch(self, partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the token ids at each location. Input must be sorted by shard."""
        shard_starts = sizes_to_offsets(self.shard_sizes)
        for shard, rows in _iter_sorted_groups(partition, "shard"):
            offsets = rows["offset"].to_numpy()
            lengths = rows["length"].to_numpy().astype(np.int64)
            with _open_input_file(f"{self.path}/{self.shard_files[shard]}") as file:
                for chunk in slice_by_size(lengths):
                    token_arrays = map(
                        partial(self._ids, file), offsets[chunk], lengths[chunk]
                    )
                    token_ids = pa.array(
                        [tokens.astype("<u4").tobytes() for tokens in token_arrays],
                        pa.binary(),
                    )
                    columns = [
                        rows["doc_id"][chunk],
                        shard_starts[shard] + offsets[chunk],
                        lengths[chunk],
                        token_ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    def _records(self, bucket: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``keys`` found in a bucket and their index records."""
        if self.index_files[bucket] is None:
            return keys[:0], np.zeros(0, INDEX_RECORD_DTYPE)
        with _open_input_file(f"{self.path}/{self.index_files[bucket]}") as file:
            if bucket not in self._functions:
                header_size = int.from_bytes(file.read(8), "little")
                self._functions[bucket] = (
                    PerfectHash.from_bytes(file.read(header_size)),
                    8 + header_size,
                )
            perfect_hash, records_start = self._functions[bucket]
            slots = np.maximum(perfect_hash.slots(keys), 0)
            first_slot = slots.min()
            num_slots = np.ptp(slots) + 1
            data = file.read_at(
                num_slots * INDEX_RECORD_DTYPE.itemsize,
                records_start + first_slot * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(data, INDEX_RECORD_DTYPE)[slots - first_slot]
        is_match = records["fingerprint"] == _fingerprints(keys)
        return keys[is_match], records[is_match]

    def _ids(self, shard_file: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard_file.read_at(length * itemsize, offset * itemsize), self.id_type
        )


def _write_shards(
    docs: DataFrame,
    output_dir: str,
    encoder: Broadcast,
    eos_token_id: int,
    id_type: str,
) -> DataFrame:
    """Write one shard per ``doc_id`` range. Return each document's location and shard ``file``."""

    def write_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filename = f"{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
        slices = (
            batch[chunk]
            for batch in partition
            for chunk in slice_by_size(get_value_lengths(batch["text"]))
        )
        with _open_output_stream(f"{output_dir}/{filename}") as file:
            for rows in slices:
                token_ids = encoder.value.encode(rows["text"])
                lengths = get_value_lengths(token_ids).astype(np.int32) + 1
                flat_ids = token_ids.flatten().to_numpy().astype(id_type)
                file.write(np.insert(flat_ids, np.cumsum(lengths - 1), eos_token_id))
                offsets = tokens_written + sizes_to_offsets(lengths)
                tokens_written = offsets[-1]
                shards, files = np.full(len(rows), shard, np.int32), pa.repeat(
                    filename, len(rows)
                )
                columns = [rows["doc_id"], shards, offsets[:-1], lengths, files]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "length", "file"]
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sanitized_df = sorted_df.withColumn("text", batches.valid_utf8_text())
    return stored(
        sanitized_df.mapInArrow(write_partition, f"{_LOCATION_SCHEMA}, file string")
    )


def _write_index(
    locations_df: DataFrame, output_dir: str, num_buckets: int
) -> list[str | None]:
    """Write one index file per non-empty hash bucket and return the file names by bucket."""

    def write_bucket(rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        bucket = rows["bucket"][0].as_py()
        perfect_hash = PerfectHash.build(keys)
        records = np.zeros(len(keys), INDEX_RECORD_DTYPE)
        columns = [
            _fingerprints(keys),
            *(rows[name].to_numpy() for name in INDEX_RECORD_DTYPE.names[1:]),
        ]
        records[perfect_hash.slots(keys)] = np.rec.fromarrays(
            columns, INDEX_RECORD_DTYPE
        )
        name = f"{bucket:06d}-{uuid.uuid4().hex[:12]}.index"
        header = perfect_hash.to_bytes()
        with _open_output_stream(f"{output_dir}/{name}") as file:
            file.write(len(header).to_bytes(8, "little") + header + records.tobytes())
        return pa.table({"bucket": [bucket], "file": [name]})

    first_location = F.min(F.struct("shard", "offset", "length")).alias("place")
    deduplicated_df = (
        locations_df.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(first_location)
    )
    by_bucket = deduplicated_df.select(
        "doc_id", "place.*", _hash_bucket(num_buckets)
    ).groupBy("bucket")
    files = dict(
        by_bucket.applyInArrow(write_bucket, "bucket long, file string").collect()
    )
    return [files.get(bucket) for bucket in range(num_buckets)]


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, eos_token_id: int
) -> TokenStore:
    """Tokenize each text, append ``eos_token_id`` and write the result to a new store at ``path``.

    A null or empty text produces only the EOS token. Every row is written. Rows with a null
    ``doc_id`` come last and are not indexed. Rows with a duplicate ``doc_id`` are ordered by text
    hash, and the index points to the first. Other columns are not stored. Raises
    ``FileExistsError`` if ``path`` already exists.

    Texts are never truncated. Empty input produces an empty store that can still be queried.
    """
    target = Folder(docs.sparkSession, path)
    if target.exists():
        raise FileExistsError(target.path)
    encoder = TextEncoder(tokenizer_path)
    id_type = "<u2" if max(encoder.vocabulary_size - 1, eos_token_id) < 2**16 else "<u4"
    with target.publishing() as staging:
        staging_dir = staging.create().path
        broadcast_encoder = batches.broadcast_with_code(docs.sparkSession, encoder)
        locations_df = _write_shards(
            docs, staging_dir, broadcast_encoder, eos_token_id, id_type
        )
        shard_stats = (
            locations_df.groupBy("shard", "file")
            .agg(F.sum("length"), F.count("*"))
            .collect()
        )
        num_shards = max((row.shard + 1 for row in shard_stats), default=0)
        files, sizes, num_docs = [None] * num_shards, [0] * num_shards, 0
        for shard, file, size, num_rows in shard_stats:
            files[shard], sizes[shard], num_docs = file, size, num_docs + num_rows
        num_buckets = max(num_shards, math.ceil(num_docs / _MAX_BUCKET_KEYS), 1)
        manifest = {
            "id_type": id_type,
            "shard_files": files,
            "shard_sizes": sizes,
            "index_files": _write_index(locations_df, staging_dir, num_buckets),
        }
        with _open_output_stream(f"{staging_dir}/manifest.json") as file:
            file.write(json.dumps(manifest).encode())
    return TokenStore.open(target.path)


def read_token_store(store: TokenStore, keys_df: DataFrame) -> DataFrame:
    """Return ``start``, ``n_tokens`` and ``ids`` for each stored ``doc_id`` in ``keys_df``.

    ``start`` is the document's token offset across all shards. ``ids`` is a binary column of
    unsigned 32-bit integers. Keys are grouped by index file, then by shard, so each file is read
    in order.
    """
    broadcast_store = batches.broadcast_with_code(keys_df.sparkSession, store)
    lookup_df = keys_df.select(F.col("doc_id").cast("long")).dropna()
    lookup_df = lookup_df.select("doc_id", _hash_bucket(len(store.index_files)))
    bucketed_df = lookup_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    locations_df = stored(
        bucketed_df.mapInArrow(
            lambda partition: broadcast_store.value.look_up(partition), _LOCATION_SCHEMA
        )
    )
    # Location rows are small but expand to whole documents, so set parallelism by shard count.
    partitioned_df = locations_df.repartitionByRange(
        max(len(store.shard_files), 1), "shard", "offset"
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "offset")
    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return sorted_df.mapInArrow(
        lambda partition: broadcast_store.value.fetch(partition), output_schema
    )
