"""Co-occurrence counting over baskets: sorted arrays of distinct ``items``, such as a recipe's ingredients.

Basket size is bounded: a recipe's ingredients all come from one document, and its axes from the crawl plan. An
item may appear in any number of baskets, so no operator here collects all baskets for one item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.keyed import union_all
from larder.operators.skew import bucket_join
from larder.session import task_count, ensure_min_partitions
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize

# Pair counting for a basket with more items than this is split across tasks.
_STRIP_WIDTH = 32


def to_baskets(links: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return one row per ``basket_col`` value, with its sorted, distinct ``items``."""
    return links.groupBy(basket_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per distinct basket, with its number of occurrences as ``weight``."""
    return baskets.groupBy("items").agg(F.count("*").alias("weight"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Return the ``basket_count`` of each ``item``, weighted by the ``weight`` column if present."""
    items = baskets.select(F.explode("items").alias("item"), _weight(baskets))
    return items.groupBy("item").agg(F.sum("weight").alias("basket_count"))


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Return the ``basket_count`` of each co-occurring pair with ``item_a`` < ``item_b``.

    This is a sparse matrix product without a self-join. Pairs are aggregated map-side, so only partial sums
    are shuffled. Large baskets are split into slices that are distributed across tasks. Callers that need
    a minimum count should first filter out the items below that count.
    """
    size = F.size("items")
    slices = (
        baskets.filter(size > 1)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size - 1, F.lit(_STRIP_WIDTH)))
        )
        .select(F.slice("items", F.col("start"), size).alias("items"), _weight(baskets))
        .repartition(task_count(baskets.sparkSession))
    )
    return (
        slices.select(
            "*",
            F.posexplode(F.slice("items", 1, _STRIP_WIDTH)).alias("place", "item_a"),
        )
        .withColumn("item_b", F.explode(F.slice("items", F.col("place") + 2, size)))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("basket_count"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: unchanged, and with ``item_a`` and ``item_b`` swapped."""
    swapped = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))
    other_cols = [
        column for column in pairs.columns if column not in ("item_a", "item_b")
    ]
    return pairs.select(
        F.inline(F.array(F.struct("item_a", "item_b"), swapped)), *other_cols
    )


def join_item_attributes(
    pairs: DataFrame, attributes: DataFrame, item_col: str = "item"
) -> DataFrame:
    """Join item attributes to both sides of each pair, as columns suffixed with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        suffixed_cols = [
            f"{'item' if column == item_col else column}_{side}"
            for column in attributes.columns
        ]
        pairs = pairs.join(attributes.toDF(*suffixed_cols), f"item_{side}")
    return pairs


def find_item_swaps(baskets: DataFrame) -> DataFrame:
    """Find ordered pairs of baskets that differ only in that ``item_b`` replaces ``item_a``.

    The baskets must be distinct and materialized. Their other columns are kept with the same suffixes. The join key is
    the *base* (all items but one), and only bases whose hash occurs more than once are materialized as arrays.
    """
    base = F.array_remove("items", F.col("item"))
    exploded = (
        ensure_min_partitions(baskets)
        .withColumn("item", F.explode("items"))
        .withColumn("base_hash", F.xxhash64(base))
    )
    shared_hashes = materialize(
        exploded.groupBy("base_hash").count().filter("count > 1").select("base_hash")
    )
    variants = materialize(
        exploded.join(shared_hashes, "base_hash")
        .withColumn("base", base)
        .drop("items", "base_hash")
    )
    non_key_cols = [name for name in variants.columns if name != "base"]
    left, right = (
        variants.withColumnsRenamed({name: f"{name}_{side}" for name in non_key_cols})
        for side in "ab"
    )
    return (
        bucket_join(left, right, "base", ["item_a"])
        .filter("item_a != item_b")
        .drop("base")
    )


def find_frequent_itemsets(
    links: DataFrame, basket_col: str, item_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` ``items`` whose ``basket_count`` is at least ``min_count``.

    Uses Apriori (Agrawal and Srikant, 1994): each pass extends only the frequent itemsets, by one item.
    Spark's FP-growth has no itemset size limit, so a few duplicates of one large basket would take exponential time.
    """
    frequent_items = materialize(
        links.groupBy(item_col)
        .count()
        .filter(F.col("count") >= min_count)
        .select(item_col)
    )
    baskets = to_baskets(
        links.join(frequent_items, item_col, "left_semi"), basket_col, item_col
    ).filter(F.size("items") > 1)
    baskets = materialize(deduplicate_baskets(baskets))

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.select("*", F.posexplode("rest").alias("place", "item")).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "weight",
        )

    empty_itemsets = ensure_min_partitions(baskets).select(
        F.slice("items", 1, 0).alias("items"), F.col("items").alias("rest"), "weight"
    )
    candidates = extend_itemsets(empty_itemsets)
    levels = []
    for size in range(2, max_size + 1):
        candidates = extend_itemsets(candidates)
        if levels:
            frequent_suffixes = levels[-1].select(F.col("items").alias("tail"))
            candidates = candidates.join(
                frequent_suffixes,
                F.slice("items", 2, size) == F.col("tail"),
                "left_semi",
            )
        counts = candidates.groupBy("items").agg(F.sum("weight").alias("basket_count"))
        levels.append(materialize(counts.filter(F.col("basket_count") >= min_count)))
        candidates = candidates.join(levels[-1], "items", "left_semi")
    return union_all(levels)


def greedy_cover(baskets: DataFrame, max_picks: int) -> DataFrame:
    """Repeatedly pick the item that appears in the most uncovered baskets, breaking ties by the lowest item.

    Returns ``pick_number``, ``item``, ``newly_covered`` and the running total ``covered``.
    """
    uncovered = materialize(deduplicate_baskets(baskets))
    item_type = uncovered.schema["items"].dataType.elementType.simpleString()
    picks, covered_count = [], 0
    for pick_number in range(1, max_picks + 1):
        best = count_items(uncovered).orderBy(F.desc("basket_count"), "item").first()
        if best is None:
            break
        covered_count += best.basket_count
        picks.append((pick_number, best.item, best.basket_count, covered_count))
        uncovered = uncovered.filter(~F.array_contains("items", best.item))
    schema = f"pick_number int, item {item_type}, newly_covered bigint, covered bigint"
    return literal_table(baskets.sparkSession, picks, schema)


def _weight(baskets: DataFrame) -> Column:
    return F.col("weight") if "weight" in baskets.columns else F.lit(1).alias("weight")
