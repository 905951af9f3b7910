"""Ingredient co-occurrence across recipes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.baskets import symmetrize_pairs, count_pairs, to_baskets
from larder.operators.graphs import pack_edges
from larder.plans.star import Tables


def count_ingredient_uses(
    tables: Tables, staples: Sequence[str], min_recipes: int
) -> DataFrame:
    """Return the id, name and ``use_count`` of non-staple ingredients used in at least ``min_recipes`` recipes."""
    counts = (
        tables["recipe_ingredients"]
        .groupBy("ingredient_id")
        .agg(F.count("*").alias("use_count"))
    )
    non_staples = tables["dim_ingredients"].filter(
        ~F.col("ingredient_name").isin(list(staples))
    )
    return non_staples.join(
        counts.filter(F.col("use_count") >= min_recipes), "ingredient_id"
    )


def count_ingredient_pairs(links: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Count pairwise co-occurrences of the given ``ingredients`` across all recipes with ``count_pairs``."""
    return count_pairs(
        to_baskets(
            links.join(ingredients, "ingredient_id", "left_semi"),
            "recipe_id",
            "ingredient_id",
        )
    )


def build_ingredient_graph(links: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Build a symmetric co-occurrence graph from ``count_ingredient_pairs``, in ``pack_edges`` format."""
    edges = symmetrize_pairs(count_ingredient_pairs(links, ingredients)).toDF(
        "node", "neighbour", "weight"
    )
    return pack_edges(edges, max_degree=ingredients.count())
