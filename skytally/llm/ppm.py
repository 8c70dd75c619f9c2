"""Language model scoring using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is predicted from the longest preceding context seen in training. If the byte never
followed that context, the model codes an escape and backs off to the next shorter context,
excluding the bytes that the longer one ruled out. Escape probabilities use method C (Moffat, 1990).
The model is pretrained, so a document's code length does not depend on document order.

An event is an integer that packs a byte (in the lowest bits) with its context. The trie is
distributed: below depth two, each subtree is built by the task that scores its events. At the
default order a subtree has at most 256^3 events, regardless of corpus size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skytally.llm.batches import get_utf8_buffers, find, broadcast_with_code
from skytally.llm.likelihood import (
    MAX_BROADCAST_EVENTS,
    count_events,
    score_events,
    sum_by_key,
)

# This byte never occurs in UTF-8. It pads a text's initial context and marks the end of the text.
_BOUNDARY_SYMBOL = 0xFF
_ALPHABET_SIZE = 256


def _events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    boundaries = np.repeat(offsets, order + 1)
    padded = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, boundaries, _BOUNDARY_SYMBOL)]
    )
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    is_target = padded[7:] != _BOUNDARY_SYMBOL
    is_target[offsets[1:] + (order + 1) * np.arange(1, len(offsets))] = True
    events = byte_windows.astype(np.int64)[is_target] & (
        _ALPHABET_SIZE ** (order + 1) - 1
    )
    return events, offsets + np.arange(len(offsets))


class TrieLevel:
    """All contexts of one length, stored as sorted arrays. ``shorter`` holds their suffixes."""

    def __init__(
        self, events: np.ndarray, counts: np.ndarray, shorter: "TrieLevel | None"
    ):
        self.shorter = shorter
        self._mask = (
            shorter._mask * _ALPHABET_SIZE + _ALPHABET_SIZE - 1
            if shorter
            else _ALPHABET_SIZE - 1
        )
        self._events, counts = sum_by_key(events & self._mask, counts)
        contexts = self._events >> 8
        self._contexts, totals = sum_by_key(contexts, counts)
        n_successors = sum_by_key(contexts, np.ones_like(counts))[1]
        # Total count of each context's successors in its suffix context, excluded after an escape.
        excluded = sum_by_key(
            contexts, shorter.count(self._events) if shorter else counts
        )[1]
        # Append a zero sentinel for lookup misses.
        self._counts = np.append(counts, 0)
        self._nodes = np.pad(
            np.stack([totals, n_successors, excluded]), ((0, 0), (0, 1))
        )

    def count(self, events: np.ndarray) -> np.ndarray:
        return self._counts[find(self._events, events & self._mask)]

    def log10_p(self, events: np.ndarray) -> np.ndarray:
        """Return each event's log10 probability, backing off to shorter contexts as needed."""
        log_probs = np.zeros(len(events))
        pending = np.arange(len(events))
        level, excluded = self, 0
        while level:
            pending_events = events[pending]
            total, n_successors, next_excluded = level._nodes[
                :, level._node_of(pending_events)
            ]
            count = level.count(pending_events)
            seen = total > 0
            numerator = np.where(count > 0, count, n_successors)
            escaped = count == 0
            log_probs[pending[seen]] += np.log10(
                numerator[seen] / (total - excluded + n_successors)[seen]
            )
            pending = pending[escaped]
            excluded = next_excluded[escaped]
            level = level.shorter
        log_probs[pending] -= np.log10(_ALPHABET_SIZE - n_successors[escaped])
        return log_probs

    def _node_of(self, events: np.ndarray) -> np.ndarray:
        return find(self._contexts, (events & self._mask) >> 8)


def _extend_trie(level: TrieLevel | None, counts: pa.Table, n_levels: int) -> TrieLevel:
    for _ in range(n_levels):
        level = TrieLevel(counts["event"].to_numpy(), counts["n"].to_numpy(), level)
    return level


def _group_by_subtree(events: DataFrame) -> GroupedData:
    subtree = (F.shiftright("event", 8) % _ALPHABET_SIZE**2).alias("subtree")
    aliased_columns = (F.col(name).alias(name) for name in events.columns)
    return events.select(subtree, *aliased_columns).groupBy("subtree")


@dataclass(frozen=True)
class PpmModel:
    """Counts of each byte after each context of ``order`` bytes, with ASCII letters lowercased."""

    counts: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Train a model by counting the events in all texts, including duplicate rows."""
        if not 2 <= order <= 6:
            raise ValueError("order must be from 2 to 6")
        return cls(count_events(docs, partial(_events, order=order)), order)

    def score(
        self, docs: DataFrame, max_broadcast: int = MAX_BROADCAST_EVENTS
    ) -> DataFrame:
        """Return the ``score_events`` columns, plus the code length as ``bits_per_byte``.

        The end-of-text marker counts as a byte, and is the only event in a null or empty text. A
        model trained on an empty corpus assigns 8 bits to every byte.

        Each row is scored independently and in full, including duplicates and rows with a null id.
        Other columns are ignored, and empty input returns an empty result.
        """
        order = self.order
        bigrams = self.counts.groupBy(
            (F.col("event") % _ALPHABET_SIZE**2).alias("event")
        )
        bigram_counts = bigrams.agg(F.sum("n").alias("n")).toArrow()
        top_levels = broadcast_with_code(
            docs.sparkSession, _extend_trie(None, bigram_counts, 2)
        )

        def score_subtree(query_events: pa.Table, counts: pa.Table) -> pa.Table:
            events = query_events["event"].to_numpy()
            trie = _extend_trie(
                top_levels.value, counts, order - 1 if len(events) else 0
            )
            columns = [events, trie.log10_p(events), trie.count(events) > 0]
            return pa.table(columns, ["event", "log10_p", "known"])

        def compute_log_probs(events: DataFrame) -> DataFrame:
            subtrees = _group_by_subtree(events).cogroup(_group_by_subtree(self.counts))
            return subtrees.applyInArrow(
                score_subtree, "event long, log10_p double, known boolean"
            )

        extract_events = partial(_events, order=order)
        scores = score_events(
            docs, extract_events, self.counts, compute_log_probs, max_broadcast
        )
        return scores.withColumn(
            "bits_per_byte", F.expr("-log10_p * log2(10) / n_events")
        )
