"""Queries that run each corpus operator on a full table and return a result small enough to audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.jaccard import similarity_groups
from larder.llm.mixing import (
    attach_rates,
    mix_sources,
    compute_repetition_rates,
    word_count,
)
from larder.llm.packing import tokenize_into_pieces, pack_pieces
from larder.llm.quality import QUALITY_METRICS, fit_quality, score_quality
from larder.llm.search import quantize, top_inner_products
from larder.llm.substrings import remove_repeats
from larder.llm.token_shards import read_token_shards, write_token_shards
from larder.llm.tokenizing import tokenizer_file
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from larder.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, whose labels are reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def token_shard_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's location, length and checksum."""
    shards_path = scratch_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, folder, "documents"),
        shards_path,
        tokenizer_file("byte_bpe_50k.json"),
    )
    return (
        read_token_shards(spark, shards_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similarity_groups(
        read_table(spark, folder, "documents"), shingle=4, threshold=0.85
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return one summary row per capture."""
    pages = read_table(spark, folder, "pages")
    archives = write_archives(
        pages, scratch_path(spark, "archives"), min_revisit_bytes=1000
    )
    captures = resolve_revisits(
        assemble_captures(read_records(archives, payloads=False))
    )

    def extract_page_id(metadata_col: str) -> Column:
        fields = F.filter(
            F.flatten(f"{metadata_col}.fields"),
            lambda field: field["name"] == "page-id",
        )
        return F.get(fields, 0)["value"].cast("bigint")

    payload_record = F.coalesce("original.response", "response")
    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        F.get("requests", 0)["http_line"].alias("request_line"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the sources to 150% of the corpus size and report how many words each document contributes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
    rates = compute_repetition_rates(
        docs, F.col("size"), SOURCE_WEIGHTS, budget=1.5, max_rate=2.0
    )
    sampled_sizes = (
        mix_sources(docs, rates).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    report = attach_rates(
        docs.join(sampled_sizes, "row", "left").fillna({"taken": 0}), rates, "plan"
    )
    return report.select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        "taken",
        "source",
        "plan.rate",
    )


def deduplicated_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 35-word spans and report each document's removed word count and remaining-text hash."""
    deduplicated = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the heuristic rules and the trained classifier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored_docs = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, folder, "quality"))
    )
    return scored_docs.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "quality"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, folder, "toxic"))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def packed_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and report each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents"),
        tokenizer_file("word_bpe_49k.json"),
        capacity=2048,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )
