"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns, including
any extra ones. See each operator for how it handles nulls, empty or very long texts, and duplicate rows. Empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.jaccard import drop_near_duplicates
from larder.llm.mixing import mix_sources, compute_repetition_rates, word_count
from larder.llm.packing import tokenize_into_pieces, pack_pieces
from larder.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    read_training_labels,
)
from larder.llm.substrings import remove_repeats
from larder.llm.tokenizing import tokenizer_file
from larder.llm.toxicity import drop_toxic, fit_toxicity
from larder.session import build_session
from larder.sources.scratch import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")),
        threshold=TOXICITY_THRESHOLD,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word spans and update ``n_chars``. Drop documents that had words and lost them all."""
    deduped_df = remove_repeats(
        docs.select(
            "text", F.struct("*").withField("text", F.lit("")).alias("document")
        ),
        window=35,
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including the null source, to 150% of the word count. Copies keep their document id."""
    return mix_sources(
        docs,
        compute_repetition_rates(
            docs, word_count(), SOURCE_WEIGHTS, budget=1.5, max_rate=2.0
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized piece, with its 16-bit token ``ids`` and position in a 2048-token sequence."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, id_type="<u2"
    )
    return pack_pieces(pieces, capacity=2048)


STAGES = [
    ("toxicity", reject_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("larder-corpus"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
