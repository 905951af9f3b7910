"""Exact set-similarity joins, using signatures to generate candidate pairs.

Identical sets are deduplicated before comparison, so a large group of duplicates costs no more than one set.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.baskets import to_baskets
from larder.operators.skew import bucket_join, label_duplicates
from larder.session import task_count, ensure_min_partitions
from larder.sources.scratch import materialize

_MAX_SIGNATURE_ITEMS = 4
_OWNERS_PER_BLOCK = 256


def find_one_item_extensions(sets: DataFrame) -> DataFrame:
    """Find pairs (``node_a``, ``node_b``) of distinct sets (``set_id``, ``items``) where b is a plus one item.

    A set's fingerprint is the XOR of its item hashes, so removing an item takes a single XOR.
    """
    zero = F.lit(0).cast("bigint")
    fingerprint = F.aggregate(
        "items", zero, lambda acc, item: acc.bitwiseXOR(F.xxhash64(item))
    )
    fingerprinted = sets.select("set_id", "items", fingerprint.alias("fingerprint"))
    leave_one_out = fingerprinted.withColumn("extra", F.explode("items")).select(
        F.col("set_id").alias("node_b"),
        "extra",
        F.col("fingerprint").bitwiseXOR(F.xxhash64("extra")).alias("fingerprint"),
    )
    return (
        leave_one_out.join(
            fingerprinted.toDF("node_a", "items_a", "fingerprint"), "fingerprint"
        )
        .join(
            sets.select(
                F.col("set_id").alias("node_b"), F.col("items").alias("items_b")
            ),
            "node_b",
        )
        .filter(F.array_remove("items_b", F.col("extra")) == F.col("items_a"))
        .select("node_a", "node_b")
    )


def find_jaccard_pairs(
    df: DataFrame, owner_col: str, item_col: str, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find all pairs ``owner_a`` < ``owner_b`` whose sets meet the threshold, with ``shared_count`` and ``jaccard``.

    The (owner, item) rows must be distinct. Sets with fewer than ``min_size`` items are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    item_counts = materialize(df.groupBy(item_col).agg(F.count("*").alias("uses")))
    with_frequency = df.join(item_counts, item_col).select(
        owner_col, F.struct("uses", item_col).alias("entry")
    )
    baskets = to_baskets(with_frequency, owner_col, "entry").filter(
        F.size("items") >= min_size
    )
    baskets = baskets.select(
        F.col(owner_col).alias("owner"), F.col("items")[item_col].alias("items")
    )
    labelled = materialize(label_duplicates(baskets, "owner", ["items"]))
    sets = labelled.filter("owner = first_owner").select(
        F.col("owner").alias("set_id"), "items", "copies"
    )

    overlap = F.col("shared_count")
    union_size = F.size("items_a") + F.size("items_b") - F.col("shared_count")
    similar_pairs = (
        _candidates(sets, threshold)
        .unionByName(
            sets.filter("copies > 1").select(
                *(F.col("set_id").alias(f"set_{side}") for side in "ab")
            )
        )
        .join(sets.drop("copies").toDF("set_a", "items_a"), "set_a")
        .join(sets.drop("copies").toDF("set_b", "items_b"), "set_b")
        .withColumn(
            "shared_count",
            F.size(F.array_intersect("items_a", "items_b")).cast("bigint"),
        )
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            "set_a", "set_b", "shared_count", (overlap / union_size).alias("jaccard")
        )
    )
    return _expand_to_owner_pairs(similar_pairs, labelled)


def _candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of distinct sets, whose items must be sorted rarest first.

    The sizes of two similar sets bound how many items each can have that the other lacks (``spare``), so their
    first few common items must fall within a short prefix of both. Each combination of a few prefix items is a
    signature. This is prefix filtering (Wang, Li and Feng, 2012) with join keys selective enough that a
    frequent item, or a subset shared by many sets, does not pair up dissimilar sets.
    """
    df = (
        ensure_min_partitions(sets)
        .withColumn("size", F.size("items"))
        .join(_compatible_size_pairs(sets, threshold), "size")
    )
    sizes = F.least("size", "other_size"), F.greatest("size", "other_size")
    df = df.withColumns({"place": F.lit(0), "signature": F.xxhash64(*sizes)})
    for step in range(1, _MAX_SIGNATURE_ITEMS + 1):
        next_positions = F.sequence(F.col("place") + 1, F.col("spare") + step)
        positions = F.when(F.col("signature_items") >= step, next_positions).otherwise(
            F.array("place")
        )
        df = df.withColumn("place", F.explode(positions))
        df = df.withColumn(
            "signature", F.xxhash64("signature", F.element_at("items", F.col("place")))
        )

    signatures = df.select("signature", "set_id", "size", "other_size")
    smaller = signatures.filter("size <= other_size").toDF(
        "signature", "set_a", "size_a", "size_b"
    )
    larger = signatures.filter("size >= other_size").select(
        "signature", F.col("set_id").alias("set_b")
    )
    matches = bucket_join(smaller, larger, "signature", spread_by=["set_a"])
    return (
        matches.filter("size_a < size_b OR set_a < set_b")
        .select("set_a", "set_b")
        .distinct()
    )


def _compatible_size_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of set sizes in the data that can meet the threshold, with their signature parameters."""
    num = threshold.numerator
    denom = threshold.denominator
    sizes = materialize(sets.select(F.size("items").alias("size")).distinct())
    size_range = F.sequence(
        _ceil_div(f"size * {num}L", denom), F.expr(f"int(size * {denom}L div {num})")
    )
    pairs = sizes.withColumn("other_size", F.explode(size_range))
    pairs = pairs.join(sizes.toDF("other_size"), "other_size", "left_semi")
    min_overlap = _ceil_div(f"(size + other_size) * {num}L", num + denom)
    max_unmatched = F.greatest("size", "other_size") - min_overlap
    # Large sets get shorter signatures to limit the number of combinations.
    max_signature_items = (
        F.when(max_unmatched <= 3, _MAX_SIGNATURE_ITEMS)
        .when(max_unmatched <= 20, 2)
        .otherwise(1)
    )
    return pairs.withColumns(
        {
            "spare": F.col("size") - min_overlap,
            "signature_items": F.least(max_signature_items, min_overlap),
        }
    )


def _ceil_div(dividend: str, divisor: int) -> Column:
    return F.expr(f"int(({dividend} + {divisor - 1}) div {divisor})")


def _expand_to_owner_pairs(similar_pairs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, in blocks of bounded size that are distributed across all tasks."""
    block = F.pmod(
        F.xxhash64("owner"), F.ceil(F.col("copies") / _OWNERS_PER_BLOCK)
    ).alias("block")
    # Round-robin repartitioning depends on row content, so the owner order must be deterministic across task retries.
    owners = F.sort_array(F.collect_list("owner"))
    blocks = labelled.groupBy("first_owner", block).agg(owners).drop("block")
    return (
        similar_pairs.join(blocks.toDF("set_a", "owners_a"), "set_a")
        .join(blocks.toDF("set_b", "owners_b"), "set_b")
        .repartition(task_count(similar_pairs.sparkSession))
        .withColumn("a", F.explode("owners_a"))
        .withColumn("b", F.explode("owners_b"))
        .filter("set_a != set_b OR a < b")
        .select(
            F.least("a", "b").alias("owner_a"),
            F.greatest("a", "b").alias("owner_b"),
            "shared_count",
            "jaccard",
        )
    )
