"""The corpus operators, with production settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.inputs import read_documents, read_table, get_tokenizer_path
from skytally.llm.mixing import mix_sources, cyclic_weights
from skytally.llm.near_duplicates import near_duplicate_groups
from skytally.llm.pieces import SentencePiece
from skytally.llm.pii import detect_pii
from skytally.llm.ppm import PpmModel
from skytally.llm.repeated_spans import remove_repeated_spans
from skytally.llm.search import top_inner_products
from skytally.llm.token_store import read_token_store, write_token_store
from skytally.llm.toxicity import score_toxicity, train_toxicity
from skytally.llm.toxicity_model import ToxicityModel
from skytally.llm.unigram import UnigramModel
from skytally.session import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)

_BASE_PII_TYPES = ("email", "ip", "card", "phone")
_TOXICITY_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*_BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = SentencePiece(spark, get_tokenizer_path(PIECE_MODEL))
    encoded = model.encode(read_documents(spark, data_dir), verify=True)
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, similarity at least 0.75)."""
    return near_duplicate_groups(read_documents(spark, data_dir)).drop("key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and the amount removed."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM (``score``) and a word unigram baseline.

    Both models are trained on 90% of the documents, and the remaining 10% are marked ``held_out``.
    """
    docs = read_documents(spark, data_dir)
    train_docs = docs.filter(~_is_held_out(_LANGUAGE_MODEL_FOLDS))
    unigram = UnigramModel.train(train_docs)
    baseline = unigram.score(docs).select(
        "key",
        "doc_id",
        _is_held_out(_LANGUAGE_MODEL_FOLDS).alias("held_out"),
        F.col("n_events").alias("n_tokens"),
        "n_known",
        F.lit(unigram.tokens).cast("long").alias("train_tokens"),
        F.col("log10_p").alias("base_score"),
    )
    scores = PpmModel.train(train_docs).score(docs)
    scores = scores.select("key", F.col("log10_p").alias("score"), "bits_per_byte")
    return baseline.join(scores.dropDuplicates(["key"]), "key").drop("key")


def trained_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the 20% held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(_TOXICITY_FOLDS)
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    model = trained_toxicity_model(spark, data_dir)
    return score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used per document in a source mix with cyclic weights 5, 2, 1."""
    return mix_sources(
        read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read each back through the index and checksum it."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, scratch_path(spark), get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    stored_tokens = read_token_store(store, docs)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
