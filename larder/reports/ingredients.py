"""Ingredient reports: co-occurrence, regional usage, amounts and spelling variants."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import exact_share
from larder.operators import baskets
from larder.operators.edit_distance import edit_distance_join
from larder.operators.graphs import connected_components, page_rank
from larder.operators.keyed import top_k_per_group
from larder.operators.ordering import cumulative_histogram, order_statistics
from larder.operators.skew import salted_join
from larder.plans import marts
from larder.plans.pairings import (
    build_ingredient_graph,
    count_ingredient_pairs,
    count_ingredient_uses,
)
from larder.plans.star import ingredient_links, concat_distinct_names, recipe_regions
from larder.sources.scratch import materialize
from larder.sources.warehouse import Warehouse
from larder.vocabulary import STAPLES

_MEASURE_KEY = ["ingredient_id", "measure"]


def ingredient_pairings(
    spark: SparkSession,
    folder: str,
    *,
    min_recipes: int = 5,
    staples: Sequence[str] = STAPLES,
) -> DataFrame:
    """Return ingredient pairs with their ``lift``, the ratio of observed to expected co-occurrence.

    Returns one row per pair that shares at least ``min_recipes`` recipes, with the two names in sorted order.
    Staples are excluded.
    """
    tables = Warehouse(spark, folder)
    use_counts = materialize(count_ingredient_uses(tables, staples, min_recipes))
    pairs = count_ingredient_pairs(tables["recipe_ingredients"], use_counts).filter(
        F.col("basket_count") >= min_recipes
    )
    recipe_total = ingredient_links(tables).agg(F.count_distinct("recipe_id")).scalar()
    attributes = use_counts.select(
        "ingredient_id", F.struct("ingredient_name", "use_count").alias("member")
    )
    first = F.least("member_a", "member_b")
    second = F.greatest("member_a", "member_b")
    pair_count = F.col("basket_count")
    return baskets.join_item_attributes(pairs, attributes, "ingredient_id").select(
        first["ingredient_name"].alias("ingredient_a"),
        second["ingredient_name"].alias("ingredient_b"),
        pair_count.alias("recipe_count"),
        first["use_count"].alias("count_a"),
        second["use_count"].alias("count_b"),
        (pair_count / first["use_count"] * recipe_total / second["use_count"]).alias(
            "lift"
        ),
    )


def ingredient_swaps(
    spark: SparkSession, folder: str, *, min_ingredients: int = 5
) -> DataFrame:
    """Find candidate substitutions from recipes whose ingredient sets differ by a single swap.

    ``base_count`` counts distinct sets of the remaining ingredients, so duplicate recipes do not inflate it.
    ``recipe_pairs`` counts recipe pairs with the swap, and ``together_count`` counts recipes that use both.
    """
    tables = Warehouse(spark, folder)
    recipes = baskets.to_baskets(ingredient_links(tables), "recipe_id", "ingredient_id")
    itemsets = materialize(
        baskets.deduplicate_baskets(recipes.filter(F.size("items") >= min_ingredients))
    )
    counts = F.count("*").alias("base_count"), F.expr(
        "sum(weight_a * weight_b) AS recipe_pairs"
    )
    swaps = materialize(
        baskets.find_item_swaps(itemsets)
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(*counts)
    )
    pairs = swaps.join(baskets.count_pairs(itemsets), ["item_a", "item_b"], "left")
    return baskets.join_item_attributes(
        pairs, tables["dim_ingredients"], "ingredient_id"
    ).selectExpr(
        "least(ingredient_name_a, ingredient_name_b) AS ingredient_a",
        "greatest(ingredient_name_a, ingredient_name_b) AS ingredient_b",
        "base_count",
        "recipe_pairs",
        "coalesce(basket_count, 0) AS together_count",
    )


def frequent_ingredient_sets(
    spark: SparkSession,
    folder: str,
    *,
    min_recipes: int = 5,
    min_share: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more ingredients.

    An itemset is frequent if it appears in at least ``min_recipes`` recipes and has support of at least
    ``min_share``. Its subsets are also listed, and all counts are exact.
    """
    tables = Warehouse(spark, folder)
    links = ingredient_links(tables)
    recipe_total = links.select("recipe_id").distinct().count()
    min_count = max(min_recipes, math.ceil(recipe_total * min_share))
    return (
        baskets.find_frequent_itemsets(
            links, "recipe_id", "ingredient_id", min_count, max_size
        )
        .withColumn("ingredient_id", F.explode("items"))
        .join(tables["dim_ingredients"], "ingredient_id")
        .groupBy("items", "basket_count")
        .agg(concat_distinct_names("ingredient_name").alias("ingredients"))
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "ingredient_ids"
            ),
            "ingredients",
            F.size("items").alias("set_size"),
            F.col("basket_count").alias("recipe_count"),
            F.try_divide("basket_count", F.lit(recipe_total)).alias("support"),
        )
    )


def ingredient_centrality(
    spark: SparkSession,
    folder: str,
    *,
    iterations: int = 20,
    staples: Sequence[str] = STAPLES,
) -> DataFrame:
    """Compute PageRank on the ingredient co-occurrence graph, weighted by shared recipe count.

    Scores sum to 1. Staples are excluded because they would dominate the scores. Ingredients that never co-occur
    with another are also excluded.
    """
    tables = Warehouse(spark, folder)
    non_staples = tables["dim_ingredients"].filter(
        ~F.col("ingredient_name").isin(list(staples))
    )
    scores = page_rank(
        build_ingredient_graph(tables["recipe_ingredients"], non_staples),
        iterations,
        damping=0.85,
    )
    ingredient_scores = scores.join(
        non_staples, F.col("node") == F.col("ingredient_id")
    )
    return ingredient_scores.selectExpr(
        "ingredient_name", "degree AS neighbour_count", "score"
    )


def signature_ingredients_by_region(
    spark: SparkSession,
    folder: str,
    *,
    k: int = 5,
    min_recipes: int = 3,
    min_percent: int = 1,
) -> DataFrame:
    """Return the top ``k`` ingredients per region, ranked by the share of their recipes in that region.

    ``lift`` is the ratio of an ingredient's frequency in the region to its frequency across all regions.
    ``min_recipes`` and ``min_percent`` filter out ingredients too rare for the ratio to be meaningful.
    """
    tables = Warehouse(spark, folder)
    regions = materialize(recipe_regions(tables))
    links_with_region = tables["recipe_ingredients"].join(
        regions, "recipe_id", "left_semi"
    )
    overall_counts = links_with_region.groupBy("ingredient_id").agg(
        F.count("*").alias("overall_count")
    )
    total_with_region = regions.agg(F.count_distinct("recipe_id")).scalar()
    count = F.col("recipe_count")
    region_total = F.col("total_recipes")
    candidates = (
        marts.regional_ingredient_counts(tables, regions)
        .join(marts.count_recipes_by_region(regions), "region")
        .filter((count >= min_recipes) & (count * 100 >= region_total * min_percent))
        .join(overall_counts, "ingredient_id")
    )
    order_by = [
        exact_share("recipe_count", "overall_count").desc(),
        count.desc(),
        "ingredient_name",
    ]
    lift = count / region_total * total_with_region / F.col("overall_count")
    return top_k_per_group(candidates, ["region"], order_by, k).select(
        "region",
        "rank",
        "ingredient_name",
        "recipe_count",
        "overall_count",
        lift.alias("lift"),
    )


def usual_ingredient_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ingredient's most frequent unit and its exact median amount in that unit.

    Useful for defaults and outlier checks. Only finite, positive amounts are included. Unitless counts have a
    null unit, which sorts last when breaking ties.
    """
    tables = Warehouse(spark, folder)
    unit = F.col("measure.unit")
    unit_stats = F.struct(unit.alias("usual_unit"), "unit_count", "median_amount")
    most_frequent = F.min_by(
        unit_stats, F.struct(-F.col("unit_count"), unit.isNull(), unit)
    )
    return (
        _median_amounts(_get_links_with_valid_amounts(tables))
        .groupBy("ingredient_id")
        .agg(F.sum("unit_count").alias("use_count"), most_frequent.alias("typical"))
        .join(tables["dim_ingredients"], "ingredient_id")
        .select("ingredient_name", "use_count", "typical.*")
    )


def implausible_amounts(
    spark: SparkSession, folder: str, *, factor: float = 100, min_links: int = 5
) -> DataFrame:
    """Find outlier amounts of at least ``factor`` times the median, such as grams entered as kilograms.

    The exact median is computed per ingredient and unit. Groups with fewer than ``min_links`` links are skipped.
    """
    tables = Warehouse(spark, folder)
    links = _get_links_with_valid_amounts(tables)
    medians = _median_amounts(links).filter(F.col("unit_count") >= min_links)
    return (
        links.join(
            materialize(medians.join(tables["dim_ingredients"], "ingredient_id")),
            _MEASURE_KEY,
        )
        .filter(F.col("amount") >= F.col("median_amount") * factor)
        .select("recipe_id", "ingredient_name", "amount", "unit", "median_amount")
    )


def ingredient_spelling_groups(
    spark: SparkSession, folder: str, *, min_length: int = 5
) -> DataFrame:
    """Cluster names into connected components at edit distance 1, using the most frequent spelling as canonical.

    Every stored name has a row; short names and names without variants form singleton groups. Groups need manual
    review because unrelated names, such as "onion" and "union", can also be one edit apart.
    """
    tables = Warehouse(spark, folder)
    names = tables["dim_ingredients"]
    long_names = names.filter(F.length("ingredient_name") >= min_length)
    variants = edit_distance_join(
        long_names.toDF("node_a", "name_a"),
        "name_a",
        long_names.toDF("node_b", "name_b"),
        "name_b",
        1,
    )
    components = connected_components(variants.filter("node_a < node_b")).toDF(
        "ingredient_id", "chain"
    )
    use_counts = (
        tables["recipe_ingredients"]
        .groupBy("ingredient_id")
        .agg(F.count("*").alias("use_count"))
    )
    members = materialize(
        names.join(components, "ingredient_id", "left")
        .join(use_counts, "ingredient_id", "left")
        .fillna(0, ["use_count"])
        .withColumn("chain", F.coalesce("chain", "ingredient_id"))
    )
    groups = members.groupBy("chain").agg(
        F.min_by(
            "ingredient_name", F.struct(-F.col("use_count"), "ingredient_name")
        ).alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return salted_join(members, groups, ["chain"], spread_by=["ingredient_id"]).drop(
        "chain"
    )


def _get_links_with_valid_amounts(tables: Warehouse) -> DataFrame:
    """Return links with a finite, positive amount. The ``measure`` struct makes the unit a null-safe join key."""
    valid_links = tables["recipe_ingredients"].filter(
        (F.col("amount") > 0) & (F.col("amount") < math.inf)
    )
    return valid_links.withColumn("measure", F.struct("unit"))


def _median_amounts(links: DataFrame) -> DataFrame:
    """Compute ``unit_count`` and ``median_amount`` per ingredient and measure."""
    median_ranks = {
        "lower": F.expr("(total + 1) div 2"),
        "upper": F.expr("total div 2 + 1"),
    }
    stats = order_statistics(
        cumulative_histogram(links, _MEASURE_KEY, "amount"),
        _MEASURE_KEY,
        "amount",
        median_ranks,
    )
    return stats.selectExpr(
        *_MEASURE_KEY,
        "total AS unit_count",
        "lower + (upper - lower) / 2 AS median_amount",
    )
