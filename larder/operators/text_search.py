"""Ranked full-text search for a few query terms, with no index to build or maintain."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import LETTERS_OR_DIGITS, words
from larder.sources.scratch import materialize

# Standard BM25 parameters (Robertson and Zaragoza, 2009).
_BM25_K1 = 1.2
_BM25_B = 0.75


def search_bm25(
    documents: DataFrame, key_col: str, text_col: str, terms: Sequence[str], k: int
) -> DataFrame:
    """Return the ``rank``, key and BM25 ``score`` of the top ``k`` documents containing any term, ignoring case.

    Each document is scanned once, keeping only its length and term frequencies. Near ties go to the lower key.
    """
    terms = list(dict.fromkeys(term.lower() for term in terms))
    if not terms:
        raise ValueError("A search needs at least one term")
    length = F.size("words")
    term_freqs = {
        f"hits_{index}": length - F.size(F.array_remove("words", term))
        for index, term in enumerate(terms)
    }
    tokens = documents.select(
        key_col,
        words(F.coalesce(text_col, F.lit("")), LETTERS_OR_DIGITS).alias("words"),
    )
    counts = materialize(
        tokens.withColumns({"length": length, **term_freqs}).drop("words")
    )

    doc_freq_aggs = (F.count_if(F.col(name) > 0) for name in term_freqs)
    num_docs, mean_length, *doc_freqs = counts.agg(
        F.count("*"), F.avg("length"), *doc_freq_aggs
    ).first()
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * F.col("length") / (mean_length or 1)
    )
    score = sum(
        math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        * (_BM25_K1 + 1)
        * F.col(name)
        / (F.col(name) + length_norm)
        for name, doc_freq in zip(term_freqs, doc_freqs, strict=True)
    )
    scored = counts.filter(sum(map(F.col, term_freqs)) > 0).select(
        key_col, score.alias("score")
    )
    top_k = (
        scored.withColumn("place", -F.round("score", 9))
        .orderBy("place", key_col)
        .limit(k)
    )
    sorted_matches = top_k.agg(
        F.sort_array(F.collect_list(F.struct("place", key_col, "score"))).alias(
            "matches"
        )
    )
    return sorted_matches.select(
        F.posexplode("matches").alias("index", "match")
    ).select(
        (F.col("index") + 1).cast("bigint").alias("rank"),
        f"match.{key_col}",
        "match.score",
    )
