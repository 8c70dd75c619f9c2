"""Tests for the toxicity model's gradients and its accuracy on held-out texts.

The insults here are nonsense words, made up for the tests.
"""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import gru, queries
from skytally.llm.inputs import read_table
from skytally.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_toxicity,
    sample_training_data,
)
from skytally.llm.toxicity_model import ToxicityModelConfig, ToxicityModel
from tests.comparing import rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def insert_word(text: str, word: str, position: int) -> str:
    words = text.split()
    return " ".join([*words[:position], word, *words[position:]])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    texts = [generate_text(seed, 60) for seed in range(600)]
    for i in range(0, 600, 5):
        insult = rng.choice(["Blorgh,", "grxwak" + rng.choice(["a", "er", "ish", "o"])])
        texts[i] = insert_word(texts[i], insult, rng.randrange(60))
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*texts, None], [*range(600), 2])
    )
    return train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=array.shape) for name, array in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, training=True
    ).gradients(logit_grads)
    baseline = gru.ForwardPass(weights, inputs).logits @ logit_grads
    for array, gradient in [
        (inputs, input_grads),
        *zip(weights.values(), weight_grads.values()),
    ]:
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            numerical_grad = (
                gru.ForwardPass(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-6
            array[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


def test_detects_toxic_word_at_any_position_and_with_unseen_spelling(model):
    clean = [generate_text(1000 + position, 90) for position in range(91)]
    for insult in ("blorgh", "GRXWAKish!", "grxwakery"):
        toxic = [
            insert_word(text, insult, position) for position, text in enumerate(clean)
        ]
        assert min(model.score(pa.array(toxic)).field("score").to_pylist()) > 0.5
    assert max(model.score(pa.array(clean)).field("score").to_pylist()) < 0.5


def test_vocabulary_contains_words_in_at_least_two_documents():
    texts = pa.array(["blorgh mixed", "blorgh", "kind mixed", "kind once"])
    trained_model = ToxicityModel.train(
        texts, np.array([1, 1, 0, 0]), ToxicityModelConfig()
    )
    keys, _, _ = trained_model.parameters
    assert len(keys["word"]) == len(["blorgh", "mixed", "kind"])
    known_score, unseen_score = (
        trained_model.score(pa.array(["kind", "zzz"])).field("score").to_pylist()
    )
    assert known_score != unseen_score


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(1, 100_000)
    texts = [*EDGE_CASE_TEXTS, "One", long_text, f"{long_text} blorgh"]
    docs = with_conflicting_columns(make_corpus(spark, texts, ids=[None] * len(texts)))
    *clean, toxic = rows(score_toxicity(docs, model))
    assert all(0 <= row["score"] < 0.5 for row in clean) and 0.5 < toxic["score"] <= 1
    assert (
        clean[0]["score"] == pytest.approx(clean[1]["score"])
        and toxic["worst_word"] > 99_960
    )
    assert rows(drop_toxic(docs, model)) == rows(docs)[:-1]
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()


def test_model_without_training_data_drops_no_documents(spark):
    untrained_model = train_toxicity(
        make_corpus(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert drop_toxic(
        make_corpus(spark, EDGE_CASE_TEXTS), untrained_model
    ).count() == len(EDGE_CASE_TEXTS)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_corpus(spark, [f"{n:010d}" for n in range(100)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    assert (
        sample_training_data(docs, labels, max_examples=30, max_bytes=9999).count()
        == 30
    )
    assert (
        sample_training_data(docs, labels, max_examples=9999, max_bytes=205).count()
        == 20
    )


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    predicted, toxic = np.array(values(labelled_df, "predicted", "toxic")).T
    assert toxic[predicted == 1].mean() > 0.95 and predicted[toxic == 1].mean() > 0.85
