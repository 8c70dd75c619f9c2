"""Test that each stage's output feeds the next. The toxic word and email address are synthetic."""

import re

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skytally.llm import queries
from skytally.llm.fingerprints import compute_fingerprints
from skytally.llm.frames import stored
from skytally.llm.inputs import get_tokenizer_path
from tests.comparing import rows, values
from tests.crashing import InjectedFailure
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    needs_tokenizers,
    generate_text,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write 200 documents: every fifth is toxic, 2 is a near-duplicate of 1, and 3 has an email."""
    texts = [generate_text(n, 40) + " blorgh" * (n % 5 == 0) for n in range(200)]
    texts[2:4] = texts[1] + " more", "Write to kim@mail.example today"
    docs = make_corpus(spark, texts)
    output_dir = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    labels.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_pipeline_filters_redacts_and_tokenizes_documents(spark, corpus_dir):
    rows_by_id = {
        row["doc_id"]: row for row in rows(corpus_pipeline.run(spark, corpus_dir))
    }
    assert sorted(rows_by_id) == [n for n in range(200) if n % 5 and n != 2]
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert processor.decode(rows_by_id[3]["ids"]) == "Write to <EMAIL> today"
    assert rows_by_id[3]["n_chars"] == len("Write to <EMAIL> today")


def test_encode_stage_flags_texts_that_round_trip(spark, corpus_dir):
    docs = make_corpus(
        spark, ["plain words", "a\u2581b comes back with a space", None], [0, 1, 2]
    )
    encoded = corpus_pipeline.encode_pieces(spark, docs, corpus_dir)
    assert values(encoded, "doc_id", "round_trip") == [(0, True), (1, False), (2, True)]


def test_all_stages_handle_edge_case_rows(spark, corpus_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(999, 30_000),
        "repeated row",
        "repeated row",
        "no id",
    ]
    docs = input_docs = with_conflicting_columns(
        make_corpus(spark, texts, [*range(len(texts) - 3), 50, 50, None])
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(spark, docs, corpus_dir))
    assert values(docs, "doc_id") == [(n,) for n in (None, 3, 4, 5, 6, 7, 8, 50)]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_corpus(spark, []).selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_resumes_from_failed_stage(spark, corpus_dir, tmp_path, monkeypatch):
    def raise_failure(spark, docs, data_dir):
        raise InjectedFailure

    def keep_even_ids(spark, docs, data_dir):
        return docs.where("doc_id % 2 = 0")

    def run_stages(first_stage, second_stage, data_dir=corpus_dir):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run_pipeline(spark, data_dir, f"{tmp_path}/out")

    with pytest.raises(InjectedFailure):
        run_stages(corpus_pipeline.redact_personal_data, raise_failure)
    assert run_stages(raise_failure, keep_even_ids) == {
        "documents": 200,
        "first": 200,
        "second": 100,
    }
    make_corpus(spark, ["other"]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(FileExistsError):
        run_stages(keep_even_ids, keep_even_ids, str(tmp_path))


def test_redaction_mixing_and_fingerprints_use_no_python_udfs(
    spark, corpus_dir, capsys
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    redacted = corpus_pipeline.redact_personal_data(spark, docs, corpus_dir)
    compute_fingerprints(
        corpus_pipeline.mix_sources(spark, redacted, corpus_dir)
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
