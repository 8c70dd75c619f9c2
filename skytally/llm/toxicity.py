"""Toxicity scoring with a recurrent network trained on a bounded sample of labelled texts."""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import apply_in_slices, broadcast_with_code, valid_utf8_text
from skytally.llm.frames import stored, with_struct_fields
from skytally.llm.toxicity_model import ToxicityModelConfig, ToxicityModel


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return a pseudorandom sample of untruncated texts within the row and byte limits.

    The output columns are ``text``, ``toxic`` and ``turn`` (the text hash used as the sort key).
    """
    labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    labels_df = labels_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    mean_labels_df = labelled_df.groupBy(valid_utf8_text().alias("text")).agg(
        F.avg("toxic").alias("toxic")
    )
    byte_length = F.octet_length("text").alias("bytes")
    sort_key = F.xxhash64("text").alias("turn")
    examples_df = stored(mean_labels_df.select("*", byte_length, sort_key)).filter(
        F.col("bytes") <= max_bytes
    )

    candidates = (
        examples_df.select("turn", "bytes")
        .orderBy("turn")
        .limit(max_examples)
        .toArrow()
    )
    sampled_keys = candidates["turn"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    ]
    is_sampled = (
        F.col("turn") <= int(sampled_keys[-1]) if len(sampled_keys) else F.lit(False)
    )
    return examples_df.filter(is_sampled).selectExpr(
        "text", "int(toxic >= 0.5) AS toxic", "turn"
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 24 << 20,
    config: ToxicityModelConfig = ToxicityModelConfig(),
) -> ToxicityModel:
    """Train a model on ``docs`` joined to ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    A single task trains on at most ``max_examples`` untruncated texts totalling at most
    ``max_bytes``, and returns only the parameters. Label rows with nulls or no matching document
    are ignored. An id with conflicting labels is treated as toxic. Identical texts are
    deduplicated and assigned their majority label.
    """

    def fit(sample: pa.Table) -> pa.Table:
        texts, targets, _ = sample.sort_by("turn").columns
        model = ToxicityModel.train(texts.combine_chunks(), targets.to_numpy(), config)
        return pa.table({"parameters": [pickle.dumps(model.parameters)]})

    sample = sample_training_data(docs, labels, max_examples, max_bytes)
    model_rows = sample.groupBy().applyInArrow(fit, "parameters binary").collect()
    if not model_rows:
        return ToxicityModel.train(pa.array([], pa.string()), np.zeros(0, int), config)
    return ToxicityModel(config, pickle.loads(model_rows[0].parameters))


def _verdicts(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return apply_in_slices(
        lambda x: broadcast_model.value.score(x),
        "score double, worst_word long",
        valid_utf8_text(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_word``, the word offset of the highest-scoring window.

    Every window of a text is scored, and ties resolve to the earliest. A text without words is
    scored as one empty window. Scores depend only on the text, and no shuffle is required.

    Null text is scored as an empty string, and duplicate rows get the same score. Empty input
    produces an empty result. Existing ``score`` and ``worst_word`` columns are overwritten, and
    all other columns are preserved.
    """
    return with_struct_fields(docs, _verdicts(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, without modifying them."""
    return docs.filter(_verdicts(docs, model)["score"] < threshold)
