"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, data_dir)``. Its output is written to shared storage as Parquet and
read back by the next stage, so executor loss never recomputes an earlier stage. All stages except
the last preserve the document schema. Every stage processes texts without truncation, passes extra
columns through regardless of their names, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import mixing, near_duplicates, pieces, pii, toxicity
from skytally.llm.frames import stored
from skytally.llm.inputs import read_documents, get_tokenizer_path
from skytally.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, trained_toxicity_model
from skytally.session import build_session
from skytally.sources.folders import Folder


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a neural classifier trained on the labels in ``data_dir``.

    Classification uses only the text, treating null as empty, so duplicates get the same result.
    """
    return toxicity.drop_toxic(docs, trained_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each group and all empty documents.

    Exact duplicate rows are reduced to one. A row with a null id is kept unless it has a
    near-duplicate with a non-null id.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text remains null."""
    return _with_char_count(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping null and empty texts.

    A null source is treated as its own source, and duplicate rows are counted individually.
    """
    mixture = mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return _with_char_count(mixture.documents())


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and ``n_tokens``.

    Null or empty text yields no tokens. ``round_trip`` indicates whether decoding the ids
    reproduces the original text.
    """
    model = pieces.SentencePiece(spark, get_tokenizer_path(PIECE_MODEL))
    return model.encode(docs, verify=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write each stage's output to a subfolder of ``out_dir`` and return row counts by stage.

    Each output is committed with a single rename. Rerunning after a crash resumes from the first
    incomplete stage. Raises ``FileExistsError`` if an output was built from different input files.
    """
    docs = read_documents(spark, data_dir)
    input_files = sorted(docs.inputFiles())
    counts = {"documents": docs.count()}
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        output_folder = Folder(spark, out_dir) / f"{stage_number}-{name}"
        if not output_folder.exists():
            with output_folder.publishing() as staging_folder:
                stage(spark, docs, data_dir).write.parquet(staging_folder.path)
                (staging_folder / "_made_from").write_lines(input_files)
        elif (output_folder / "_made_from").read_lines() != input_files:
            raise FileExistsError(f"{output_folder.path} was made from other documents")
        docs = spark.read.parquet(output_folder.path)
        counts[name] = docs.count()
    return counts


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "out_dir", help="gets a folder per stage; finished stages are skipped"
    )
    args = parser.parse_args()
    for name, row_count in run_pipeline(
        build_session(), args.data_dir, args.out_dir
    ).items():
        print(f"{name:<14}{row_count:>16,}")


if __name__ == "__main__":
    main()
