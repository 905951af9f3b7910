"""Diet overlap and cuisine similarity reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import percentage
from larder.operators import baskets
from larder.plans.star import recipe_tags
from larder.schemas import CUISINE
from larder.sources.scratch import materialize
from larder.sources.warehouse import Warehouse
from larder.vocabulary import STAPLES


def diet_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute diet tag co-occurrence, to identify commonly combined diets and synonymous tags."""
    warehouse = Warehouse(spark, folder)
    tag_sets = materialize(
        baskets.deduplicate_baskets(
            baskets.to_baskets(warehouse["recipe_diets"], "recipe_id", "diet_id")
        )
    )
    recipe_counts = baskets.count_items(tag_sets).toDF("diet_id", "recipes")
    diets = (
        warehouse["dim_diets"].toDF("diet_id", "diet").join(recipe_counts, "diet_id")
    )
    pairs = baskets.join_item_attributes(
        baskets.symmetrize_pairs(baskets.count_pairs(tag_sets)), diets, "diet_id"
    )
    return pairs.select(
        "diet_a",
        "diet_b",
        "recipes_a",
        F.col("basket_count").alias("shared_recipes"),
        percentage("basket_count", "recipes_a").alias("overlap_pct"),
    )


def cuisine_similarity(
    spark: SparkSession, folder: str, *, staples: Sequence[str] = STAPLES
) -> DataFrame:
    """Compute pairwise cosine similarity of cuisines' ingredient counts, to check their grouping into regions.

    Recipes are aggregated to one row per cuisine and ingredient before the self-join. The cuisine dimension is a
    fixed set, which bounds the number of rows per join key.
    """
    warehouse = Warehouse(spark, folder)
    cuisines = warehouse["dim_cuisines"]
    ingredient_counts = materialize(
        warehouse["recipe_ingredients"]
        .join(recipe_tags(warehouse, CUISINE), "recipe_id")
        .groupBy("cuisine_name", "ingredient_id")
        .agg(F.count("*").cast("double").alias("uses"))
        .join(
            warehouse["dim_ingredients"].filter(
                ~F.col("ingredient_name").isin(list(staples))
            ),
            "ingredient_id",
        )
        .select("ingredient_id", "cuisine_name", "uses")
    )
    dot_products = (
        ingredient_counts.toDF("ingredient_id", "item_a", "uses_a")
        .join(
            ingredient_counts.toDF("ingredient_id", "item_b", "uses_b"), "ingredient_id"
        )
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(
            F.count("*").alias("shared_ingredients"),
            F.expr("sum(uses_a * uses_b)").alias("product"),
        )
    )
    norms = ingredient_counts.groupBy("cuisine_name").agg(
        F.expr("sqrt(sum(uses * uses))").alias("length")
    )
    return baskets.join_item_attributes(
        dot_products, norms.join(cuisines, "cuisine_name"), "cuisine_name"
    ).selectExpr(
        "item_a AS cuisine_a",
        "item_b AS cuisine_b",
        "shared_ingredients",
        "product / (length_a * length_b) AS cosine",
        "coalesce(region_a = region_b, false) AS same_region",
    )
