"""Mix sources to target weights in fixed-length word blocks, using only built-in Spark functions.

1. Each source's documents are shuffled and packed end to end into blocks.
2. Every block that a source must supply is assigned to a random shard. Each shard therefore gets a
   multinomial draw of source counts, while the totals still meet the targets.
3. A source's n-th slot takes the n-th block of a pseudorandom permutation. Each epoch uses a new
   permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks by index.

Planning uses only word counts. Document text is shuffled only when it is requested.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm import frames
from skytally.llm.frames import BLANK, WORD, let, stored, text_or_empty

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
SourceWeighter = Callable[[DataFrame], DataFrame]

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 4096


def fixed_weights(weights: Mapping[str | None, float]) -> SourceWeighter:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> SourceWeighter:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = frames.with_global_row_index(sources, [F.asc_nulls_last("source")])
        pattern_index = (F.col("place") % len(pattern)).cast("int")
        return indexed.withColumn(
            "weight", F.lit([float(w) for w in pattern])[pattern_index]
        ).drop("place")

    return add_weights


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` to its position in a pseudorandom permutation of 0 to ``size`` - 1.

    The swap-or-not shuffle (Hoang, Morris and Rogaway, 2012) handles any size without a table.
    """

    def swap_or_not(value: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_num), size) - value, size)
        should_swap = F.xxhash64(seed, round_num, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], *order: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _with_word_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by weight, redistributing the excess until no source is over its cap."""
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (word_budget - (capped_words or 0)) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight


def _pack_blocks(sized_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that fill each ``block`` of each ``pool``.

    A source of n documents is hashed into sqrt(n) buckets (``lane``) to bound window partition size.
    """
    key_hash = F.xxhash64(F.lit(seed), "key")
    bucket = F.pmod(key_hash, F.ceil(F.sqrt("documents")))
    bucketed_docs = sized_docs.filter("size > 0").select(
        "row", "key", "pool", "size", bucket.alias("lane")
    )
    buckets = bucketed_docs.groupBy("pool", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "pool",
        "lane",
        _exclusive_running_sum("size", ["pool"], "lane").alias("lane_start"),
    )
    doc_start = F.col("lane_start") + _exclusive_running_sum(
        "size", ["pool", "lane"], key_hash, "row"
    )
    doc_offsets = bucketed_docs.join(buckets, ["pool", "lane"]).withColumn(
        "start", doc_start
    )

    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(block_start, F.col("start"))
    span_end = F.least(block_start + block_words, F.expr("start + size"))
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "pool",
        "block",
        "row",
        "key",
        "size",
        (span_start - block_start).alias("position"),
        (span_start - F.col("start")).alias("first_word"),
        (span_end - span_start).alias("words"),
    )


def _count_shard_slots(
    source_draws: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the number of slots (``count``) that each ``shard`` allocates to each ``pool``."""
    num_shards = max(
        math.ceil((source_draws.agg(F.sum("draws")).first()[0] or 0) / shard_blocks), 1
    )
    range_start = F.explode(
        F.expr(f"sequence(0L, draws - 1, {_DRAWS_PER_ROW}L)")
    ).alias("first")
    draw_ranges = source_draws.select("pool", "draws", range_start).repartition(
        "pool", "first"
    )
    draw = F.explode(
        F.expr(f"sequence(first, least(first + {_DRAWS_PER_ROW}, draws) - 1)")
    )
    shard = F.pmod(F.xxhash64(F.lit(seed), "pool", "draw"), F.lit(num_shards))
    return (
        draw_ranges.select("pool", draw.alias("draw"))
        .groupBy("pool", shard.alias("shard"))
        .count()
    )


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``pool``, ``epoch`` and ``block`` to each ``slot`` of each ``shard``.

    A source's final partial block stays last in every epoch, so the draw index alone determines how
    many words the source has already supplied and how much of its quota remains (``room``).
    """
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    num_draws = F.expr(
        f"quota div source_size * blocks + ceil(quota % source_size / {block_words})"
    )
    source_draws = quotas.withColumn(
        "blocks", F.ceil(F.col("source_size") / block_words)
    )
    source_draws = source_draws.withColumn("draws", num_draws)
    slot_counts = _count_shard_slots(source_draws, shard_blocks, seed)
    draw_ranges = slot_counts.withColumn(
        "first", _exclusive_running_sum("count", ["pool"], "shard")
    )
    draw_ranges = (
        draw_ranges.hint("merge").join(source_draws, "pool").repartition("shard")
    )
    draws = draw_ranges.withColumn(
        "draw", F.explode(F.expr("sequence(first, first + count - 1)"))
    )

    epoch = F.expr("draw div blocks")
    index = F.expr("draw % blocks")
    num_full_blocks = F.expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        index, num_full_blocks, F.xxhash64(F.lit(seed), "pool", epoch)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("draw", "pool", F.lit(seed))
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "pool",
        epoch.alias("epoch"),
        F.when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        (F.col("quota") - epoch * F.col("source_size") - index * block_words).alias(
            "room"
        ),
    )


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Return the text of each word span, including its trailing whitespace."""

    def slice_words(words: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.array_join(F.slice(words, s["first_word"] + 1, s["words"]), ""),
        )

    return let(F.regexp_extract_all(text, F.lit(f"{WORD}{BLANK}*"), 0), slice_words)


@dataclass(frozen=True)
class Mixture:
    """A mixing plan for ``docs``. ``stretches`` maps word spans to their shards and slots."""

    docs: DataFrame
    sized: DataFrame
    stretches: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, words sampled (``taken``) and source per row."""
        sampled_words = self.stretches.groupBy("row").agg(F.sum("words").alias("taken"))
        doc_usage = self.sized.join(sampled_words, "row", "left").fillna({"taken": 0})
        return doc_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "pool.source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every epoch that samples any part of it.

        If the last epoch samples only some blocks of a document, ``text`` has only their words.
        """
        sampled_docs = self._with_documents("first_word", "words")
        partial_text = F.array_join(
            _extract_word_spans(F.col("doc.text"), F.col("stretches")), ""
        )
        is_complete = F.col("taken") == F.col("size")
        return frames.unpack_documents(
            sampled_docs,
            text=F.when(is_complete, F.col("doc.text")).otherwise(partial_text),
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: shard, slot, source, n_words and text."""
        sampled_docs = self._with_documents(
            "first_word", "words", "shard", "slot", "position"
        )
        sampled_docs = sampled_docs.withColumn(
            "text", _extract_word_spans(F.col("doc.text"), F.col("stretches"))
        )
        spans = sampled_docs.select(
            "doc.source", F.inline(F.arrays_zip("stretches", "text"))
        )
        trimmed = F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")).alias("text")
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("stretches.position", trimmed))
        )
        return spans.groupBy("stretches.shard", "stretches.slot", "source").agg(
            F.sum("stretches.words").alias("n_words"),
            F.array_join(sorted_spans["text"], "\n\n").alias("text"),
        )

    def _with_documents(self, *fields: str) -> DataFrame:
        doc_spans = self.stretches.groupBy("key", "row", "size", "epoch").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("stretches"),
            F.sum("words").alias("taken"),
        )
        return (
            frames.pack_documents(self.docs, "source")
            .dropDuplicates(["key"])
            .join(doc_spans, "key")
        )


def mix_sources(
    docs: DataFrame,
    add_weights: SourceWeighter,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``share`` times the total word count, in shards of about ``shard_blocks`` blocks.

    ``docs`` must also have a ``source`` column, where null is a valid source. Each source supplies
    its target, rounded to a whole word, and no word is sampled more than ``max_epochs`` times. Texts
    without words are never sampled. Duplicate rows and rows with a null id are treated like any
    others. The plan depends on the rows and the ``seed``, not on the partitioning.

    A null text has no words, and a long text spans as many blocks as needed. Empty input produces
    an empty mix. Other columns do not affect the plan, regardless of their names.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("pool")
    row_id = F.monotonically_increasing_id().alias("row")
    word_counts = stored(
        docs.select(row_id, frames.row_key("source"), source_key, word_count)
    )
    totals = F.sum("size").alias("source_size"), F.count("*").alias("documents")
    weighted_sources = stored(
        add_weights(word_counts.groupBy("pool.source").agg(*totals))
    )
    targets = _with_word_targets(weighted_sources, share, max_epochs)
    sources = stored(targets.select(source_key, "source_size", "documents", "target"))

    sized_docs = word_counts.join(
        F.broadcast(sources) if frames.is_broadcastable(sources) else sources, "pool"
    )
    # Force a sort-merge join: Spark underestimates the exploded sources and would broadcast them.
    slots = _assign_slots(sources, block_words, shard_blocks, seed).hint("merge")
    slot_spans = slots.join(
        _pack_blocks(sized_docs, block_words, seed), ["pool", "block"]
    )
    within_quota = slot_spans.withColumn(
        "words", F.least("words", F.expr("room - position"))
    )
    return Mixture(docs, sized_docs, within_quota.filter("words > 0").drop("room"))
