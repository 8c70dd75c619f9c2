"""Passage-level deduplication using a sliding window of sentences.

Every span of a few consecutive sentences is hashed. An aggregation finds the first document that
contains each span, and every sentence covered by a later occurrence is removed. Finding duplicates
shuffles only hashes and positions, and spans shared by many documents are pre-aggregated map-side.

A passage that is quoted mid-sentence, or has no punctuation, may not contain a complete span.
Wherever that can happen, a fixed-length word n-gram (a *bridge*) is used instead. It is selected by
winnowing (Schleimer, Wilkerson and Aiken, 2003), so every copy of the passage gets the same one.
"""

import re
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    Words,
    apply_in_slices,
    build_list_array,
    sizes_to_offsets,
    splitmix64_mix,
    valid_utf8_text,
)
from skytally.llm.frames import pack_documents, row_key, stored, unpack_documents

# A sentence ends at a line break or terminal punctuation, and includes trailing whitespace.
_SENTENCE_PATTERN = re.compile(
    r"""\s*+(?=\S)(?:[^.!?。！？\n]++|[.!?]++(?!["')\]]*+(?:\s|\Z)))*+"""
    r"""[.!?。！？]*+["')\]]*+\s*+""",
    re.ASCII,
)
_WORD_PATTERN = re.compile(r"\s*+\S++\s*+", re.ASCII)
# Odd bases for the two polynomial hashes that together form a 96-bit span hash.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
# A bridge can overlap an adjacent sentence by this many words by chance. Those words are kept.
_CHANCE_MATCH_WORDS = 3
_SPANS_TYPE = "array<struct<high long, low int, first int, length int, again boolean>>"
_REMAINDER_TYPE = pa.struct({"text": pa.string(), "sentences": pa.int64()})
_MAX_DOC_ID = 2**63 - 1

# Half-open intervals of word positions, as (starts, stops).
Intervals = tuple[np.ndarray, np.ndarray]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that marks the positions covered by any interval."""
    opened, closed = (
        np.bincount(bounds.clip(0), minlength=size + 1) for bounds in (starts, stops)
    )
    return np.cumsum(opened - closed)[:size] > 0


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as ``sentences`` consecutive sentences, adjusted for very short or long ones.

    A span is extended until it has ``min_words`` words, since common phrases repeat by chance. It
    ends early once it reaches ``ample_words``, which is also the length of a bridge. Every window
    of ``passage_words`` words contains a span or a bridge, regardless of the surrounding text.

    The methods operate on concatenated texts, with all positions measured in words.
    ``sentence_offsets`` holds the start of each sentence and the end of the last one, and
    ``text_offsets`` does the same for the texts.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 0 < self.ample_words <= self.passage_words:
            raise ValueError(
                "A span needs a sentence, and a bridge has to fit into a passage"
            )

    def spans(
        self, sentence_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> Intervals:
        """Return the shortest span starting at each sentence and the shortest ending at each."""
        forward = self._from(sentence_offsets)
        backward = -self._from(-sentence_offsets[::-1])[::-1]
        starts, stops = np.hstack([forward, backward])
        starts, stops = np.divmod(np.unique(starts * 2**32 + stops), 2**32)
        within_text = stops <= text_offsets[text_offsets.searchsorted(starts, "right")]
        return starts[within_text], stops[within_text]

    def bridges(
        self, spans: Intervals, word_hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Intervals:
        """Select the bridge with the lowest first-word hash in each passage containing no span."""
        starts, stops = spans
        earliest_starts = np.minimum(stops - self.passage_words + 1, starts)
        contains_span = _coverage_mask(earliest_starts, starts, len(word_hashes))
        crosses_boundary = _coverage_mask(
            text_offsets - self.passage_words + 1, text_offsets, len(word_hashes)
        )
        best = passage_starts = np.flatnonzero(~contains_span & ~crosses_boundary)
        for shift in range(1, self.passage_words - self.ample_words + 1):
            candidate = passage_starts + shift
            best = np.where(word_hashes[candidate] < word_hashes[best], candidate, best)
        best = np.unique(best)
        return best, best + self.ample_words

    def _from(self, offsets: np.ndarray) -> np.ndarray:
        min_stop = offsets.searchsorted(offsets + self.min_words)
        default_stop = np.maximum(np.arange(len(offsets)) + self.sentences, min_stop)
        stop = np.minimum(
            default_stop, offsets.searchsorted(offsets + self.ample_words)
        )
        return np.stack(
            [offsets[stop < len(offsets)], offsets[stop[stop < len(offsets)]]]
        )


def split_sentences(text: str) -> list[str]:
    """Split text losslessly into sentences. Text that is all ASCII whitespace has no sentences."""
    return _SENTENCE_PATTERN.findall(text) if _WORD_PATTERN.match(text) else []


def _hash_intervals(
    word_hashes: np.ndarray, intervals: Intervals, base: int
) -> np.ndarray:
    """Compute a polynomial rolling hash of the words in each interval, using prefix sums."""
    starts, stops = intervals
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.insert(np.cumsum(word_hashes * powers), 0, 0)
    return splitmix64_mix(
        (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def _hash_spans(texts: pa.Array, rule: SpanRule) -> pa.Array:
    """Return the hash and position of each text's spans and bridges.

    ``again`` flags a span that already occurred in the same text.
    """
    sentences = [split_sentences(text) for text in texts.to_pylist()]
    words = Words.split(
        pc.utf8_lower(pa.array(chain.from_iterable(sentences), pa.string()))
    )
    text_offsets = words.offsets[sizes_to_offsets(list(map(len, sentences)))]
    word_hashes = words.hashes()

    spans = rule.spans(words.offsets, text_offsets)
    starts, stops = np.hstack([spans, rule.bridges(spans, word_hashes, text_offsets)])
    high, low = (
        _hash_intervals(word_hashes, (starts, stops), base) for base in _HASH_BASES
    )
    text_index = text_offsets.searchsorted(starts, "right") - 1
    is_span = np.arange(len(starts)) < len(spans[0])
    is_repeat = (
        pd.DataFrame({"text": text_index, "hash": high}).duplicated().to_numpy()
        & is_span
    )

    int32_columns = (
        column.astype(np.int32)
        for column in (low, starts - text_offsets[text_index], stops - starts)
    )
    columns = [high, *int32_columns, is_repeat]
    span_structs = pa.StructArray.from_arrays(
        columns, ["high", "low", "first", "length", "again"]
    )
    order = np.argsort(starts, kind="stable")
    return build_list_array(
        starts[order].searchsorted(text_offsets), span_structs.take(order)
    )


def _remove_spans(text: str, cuts: list[dict]) -> tuple[str, int]:
    """Return the text with ``cuts`` removed, and the number of sentences removed entirely."""
    sentences = split_sentences(text)
    sentence_offsets = sizes_to_offsets(
        [len(sentence.encode().split()) for sentence in sentences]
    ).tolist()
    starts, lengths = np.array([(cut["first"], cut["length"]) for cut in cuts]).T
    keep_mask = (
        ~_coverage_mask(starts, starts + lengths, sentence_offsets[-1])
    ).tolist()
    parts = []
    for sentence, (start, stop) in zip(sentences, pairwise(sentence_offsets)):
        sentence_mask = keep_mask[start:stop]
        if any(sentence_mask) and sentence_mask.count(False) <= _CHANCE_MATCH_WORDS:
            parts.append(sentence)
        elif any(sentence_mask):
            parts.append(
                "".join(compress(_WORD_PATTERN.findall(sentence), sentence_mask))
            )
    return "".join(parts), len(sentences) - len(parts)


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    rows = ((text.as_py(), row_cuts.as_py()) for text, row_cuts in zip(texts, cuts))
    return pa.array(
        [
            _remove_spans(text, row_cuts) if row_cuts else None
            for text, row_cuts in rows
        ],
        _REMAINDER_TYPE,
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``removed_sentences`` and ``removed_chars``.

    Span comparison ignores case and spacing. The first occurrence is the earliest one in the
    document with the smallest id. A bridge is removed only if an earlier document contains it, and
    the other words in its sentences are kept. Rows with a null id are ordered last, and rows that
    share an id, such as duplicate rows, do not precede one another. Every row is kept, even if no
    text remains, and texts without duplicates (including nulls) are unchanged.

    Texts are searched in full regardless of length, and empty input returns an empty result. Other
    columns pass through, except that any with the same names as the two added ones are replaced.
    """
    span_hashes = apply_in_slices(
        lambda texts: _hash_spans(texts, rule), _SPANS_TYPE, valid_utf8_text()
    )
    spans = stored(
        docs.select(row_key(), span_hashes.alias("all")).select(
            "key.*", F.inline("all")
        )
    )
    doc_order = F.coalesce(F.col("doc_id"), F.lit(_MAX_DOC_ID))
    span_stats = spans.groupBy("high", "low").agg(
        F.min(doc_order).alias("owner"), F.count("*").alias("n")
    )
    repeated_hashes = stored(span_stats.where("n > 1").drop("n"))

    duplicates = spans.join(repeated_hashes, ["high", "low"]).where(
        F.col("again") | (doc_order > F.col("owner"))
    )
    duplicates_by_row = duplicates.groupBy(F.struct("doc_id", "content").alias("key"))
    cuts = duplicates_by_row.agg(
        F.collect_set(F.struct("first", "length")).alias("cuts")
    )

    text = F.col("doc.text")
    affected_text = F.when(F.col("cuts").isNotNull(), F.make_valid_utf8(text))
    remainder = F.arrow_udf(_remove_spans_batch, "text string, sentences long")(
        affected_text, "cuts"
    )
    rows = pack_documents(docs).join(cuts, "key", "left").withColumn("rest", remainder)
    return unpack_documents(
        rows,
        text=F.coalesce("rest.text", text),
        removed_sentences=F.coalesce("rest.sentences", F.lit(0)),
        removed_chars=F.coalesce(F.length(text) - F.length("rest.text"), F.lit(0)).cast(
            "long"
        ),
    )
