"""Count the events in a corpus and sum their log probabilities per document.

An event is a 64-bit key, such as a word or a byte in its context. A model's event table grows with
the corpus and stays distributed. Log probabilities are precomputed and broadcast only for a bounded
number of the most frequent events, which covers every hot key. The rest are scored through a join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import batches
from skytally.llm.frames import row_key, stored

MAX_BROADCAST_EVENTS = 1_000_000

# Maps texts to a flat array of their events (at least one per text) and each text's offset into it.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Adds ``log10_p`` and a ``known`` flag to a DataFrame of distinct events.
LogProbEstimator = Callable[[DataFrame], DataFrame]

_MAX_PENDING_COUNTS = 2_000_000


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Count the occurrences (``n``) of each ``event``, pre-aggregating within each partition."""

    def merge_counts(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_by_key(*map(np.concatenate, zip(*chunks)))

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in partition:
            for row_slice in batches.slice_by_size(
                batches.get_value_lengths(batch["text"])
            ):
                pending.append(
                    np.unique(
                        extract_events(batch["text"][row_slice])[0], return_counts=True
                    )
                )
                if sum(len(keys) for keys, _ in pending) > _MAX_PENDING_COUNTS:
                    pending = [merge_counts(pending)]
                    if len(pending[0][0]) > _MAX_PENDING_COUNTS // 2:
                        yield pa.record_batch(list(pending.pop()), ["event", "n"])
        if pending:
            yield pa.record_batch(list(merge_counts(pending)), ["event", "n"])

    texts = docs.select(batches.valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "event long, n long")
    return stored(partial_counts.groupBy("event").agg(F.sum("n").alias("n")))


def _most_frequent_events(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent events, using a histogram of under 256 bins."""
    count_bin = F.floor(4 * F.log2("n"))
    min_bin = 256
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= bin_size
        if limit >= 0:
            min_bin = bin_id
    return counts.where(count_bin >= min_bin).select("event")


def score_events(
    docs: DataFrame,
    extract_events: EventExtractor,
    counts: DataFrame,
    estimate_log_probs: LogProbEstimator,
    max_broadcast: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_events``, ``n_known``, total ``log10_p`` and join ``key`` per row."""
    frequent_events = estimate_log_probs(
        _most_frequent_events(counts, max_broadcast)
    ).toArrow()
    # Append a sentinel entry for events that are missing from the lookup table (index -1).
    columns = (
        np.append(frequent_events[name].to_numpy(), False)
        for name in ("log10_p", "known")
    )
    lookup = batches.broadcast_with_code(
        docs.sparkSession, (pd.Index(frequent_events["event"].to_numpy()), *columns)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        index, log10_p, known = lookup.value
        keys, offsets = extract_events(texts)
        positions = index.get_indexer(keys)
        rare_indices = np.flatnonzero(positions < 0)
        totals = {
            "n_events": np.diff(offsets),
            "n_known": np.add.reduceat(known[positions], offsets[:-1], dtype=np.int64),
            "log10_p": np.add.reduceat(log10_p[positions], offsets[:-1]),
            "rare": batches.build_list_array(
                rare_indices.searchsorted(offsets), keys[rare_indices]
            ),
        }
        return pa.StructArray.from_arrays(list(totals.values()), list(totals))

    return_schema = "n_events long, n_known long, log10_p double, rare array<long>"
    totals = batches.apply_in_slices(
        score_batch, return_schema, batches.valid_utf8_text()
    )
    partial_scores = docs.select(row_key(), totals.alias("totals"))
    partial_scores = stored(
        partial_scores.select(
            F.monotonically_increasing_id().alias("row"), "key", "totals.*"
        )
    )

    rare_events = partial_scores.select("row", F.explode("rare").alias("event"))
    rare_scores = rare_events.join(
        stored(estimate_log_probs(rare_events.select("event").distinct())), "event"
    )
    rare_totals = rare_scores.groupBy("row").agg(
        F.count_if("known").alias("rare_known"), F.sum("log10_p").alias("rare_log10_p")
    )
    return partial_scores.join(rare_totals, "row", "left").select(
        "key.doc_id",
        "n_events",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("log10_p") + F.coalesce("rare_log10_p", F.lit(0.0))).alias("log10_p"),
        "key",
    )
