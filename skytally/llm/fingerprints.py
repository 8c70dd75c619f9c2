"""Weighted MinHash document fingerprints, using only Spark built-in functions.

Implements consistent weighted sampling (Ioffe, 2010). A document is a bag of terms weighted by term
frequency. A term is a lowercased word n-gram, by default a bigram. The probability that two
documents match on a given sample equals their weighted Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import WORD, unpack_documents, text_or_empty

# Hex digits per sample. Two different samples collide with probability 1 in 65,536.
_HEX_DIGITS = 4


def _weighted_terms(docs: DataFrame, term_words: int) -> DataFrame:
    """Return one row per distinct ``term`` hash in each text, with its ``weight`` and ``pos``.

    Term frequencies are run lengths in each text's sorted hashes, which avoids a shuffle.
    """
    words = f"regexp_extract_all(lower(text), r'{WORD}', 0)"
    ngram = ", ".join(f"get(words, n + {offset})" for offset in range(term_words))
    ngram_starts = f"sequence(0, greatest(size(words) - {term_words}, 0))"
    hashes = f"transform({ngram_starts}, n -> xxhash64({ngram}))"
    run_ends = (
        "filter(sequence(1, size(hashes)), n -> NOT hashes[n - 1] <=> get(hashes, n))"
    )
    term = "struct(hashes[n - 1] AS term, n - coalesce(get(ends, i - 1), 0) AS weight)"
    terms = f"transform(ends, (n, i) -> {term})"
    return (
        docs.selectExpr("* EXCEPT (text)", f"{words} AS words")
        .selectExpr("* EXCEPT (words)", f"sort_array({hashes}) AS hashes")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr("* EXCEPT (hashes, ends)", f"posexplode_outer({terms})")
        .selectExpr("* EXCEPT (col)", "col.*")
    )


def _weighted_minhash_sql(sample_idx: int, seed: int) -> str:
    """Build SQL for e^-a, where a = c / (y e^r) is a sample's draw for a ``term`` and ``weight``.

    Given uniform v0, v1 and u1, c = -ln(v0 v1) is Gamma(2, 1), and u0 = -ln(v0) / c is uniform and
    independent of c. Likewise, r = -ln(q) with q = u0 u1 is Gamma(2, 1), and beta = -ln(u1) / r is
    uniform. Ioffe's t = floor(ln(weight) / r + beta) and y = e^(r (t - beta)) then give
    e^-a = v0^(q^t). In this form, a term of weight 1 has t = 0 and needs no logarithms, which are
    slow in Spark.
    """
    base_seed = 3 * (seed * 2**16 + sample_idx)
    v0, v1, u1 = (
        f"((shiftrightunsigned(xxhash64({base_seed + i}L, term), 12) + 0.5D) * {2.0**-52}D)"
        for i in range(3)
    )
    q = f"(ln({v0}) / ln({v0} * {v1}) * {u1})"
    t = f"floor(ln({u1} / weight) / ln({q}))"
    return f"IF(weight = 1, {v0}, pow({v0}, pow({q}, {t})))"


def compute_fingerprints(
    docs: DataFrame, num_samples: int = 64, term_words: int = 2, seed: int = 0
) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with a ``fingerprint`` of 4 hex digits per sample.

    A sample is the term with the minimum a, together with its t. The value of a identifies both,
    so the fingerprint stores its hash. A text shorter than one n-gram counts as a single term, so
    all texts without words share a fingerprint. Every input row produces an output row, even with
    a null or duplicate id. Terms are aggregated map-side, so only one row per document is shuffled,
    or none if ``docs`` is partitioned by id.

    Null text is treated as empty, long text is not truncated, and tied terms give the same sample.
    Empty input produces empty output, and an existing ``fingerprint`` column is replaced.
    """
    metadata = F.struct("*").dropFields("text")
    content_hash = F.xxhash64("text")
    keyed = docs.withColumn("text", text_or_empty())
    keyed = keyed.select(
        "doc_id", metadata.alias("doc"), content_hash.alias("content"), "text"
    )
    sample_aggs = [
        F.expr(f"max({_weighted_minhash_sql(i, seed)}) AS best_{i}")
        for i in range(num_samples)
    ]
    copy_count = F.expr("int(count_if(pos = 0)) AS copies")
    terms = _weighted_terms(keyed, term_words)
    sampled = terms.groupBy("doc_id", "doc", "content").agg(copy_count, *sample_aggs)
    hex_hashes = (
        f"right(hex(hash(best_{i}) + {2**32}), {_HEX_DIGITS})"
        for i in range(num_samples)
    )
    fingerprints = F.expr(
        f"explode(array_repeat(lower(concat({', '.join(hex_hashes)})), copies))"
    )
    return unpack_documents(
        sampled.select("doc", fingerprints.alias("print")), fingerprint=F.col("print")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    samples = (
        F.regexp_extract_all(c, F.lit(f".{{{_HEX_DIGITS}}}"), 0) for c in (left, right)
    )
    matches = F.filter(
        F.zip_with(*samples, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) * _HEX_DIGITS / F.length(left)
