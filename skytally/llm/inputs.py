"""Read the corpus tables in a data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.folders import Folder

_SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it does not run as one task."""
    docs = read_table(spark, data_dir, "documents")
    path = Folder(spark, f"{data_dir}/documents.parquet")
    if path.is_file() and path.size_bytes() <= _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
