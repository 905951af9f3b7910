"""Gold marts computed on demand from the current silver tables, without being persisted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.recipes import has_missing_nutrient
from larder.plans import marts
from larder.plans.star import count_links, recipe_regions
from larder.schemas import INGREDIENT
from larder.sources.warehouse import Warehouse
from larder.vocabulary import NULL_SENTINEL, STAPLES


def recipe_region(spark: SparkSession, folder: str) -> DataFrame:
    """Map recipes to world regions through their cuisines, with one row per recipe and region.

    A recipe may belong to several regions, or to none if none of its cuisines maps to a region.
    """
    return recipe_regions(Warehouse(spark, folder))


def top_ingredients_by_region(
    spark: SparkSession,
    folder: str,
    *,
    k: int = marts.TOP_K,
    staples: Sequence[str] = STAPLES
) -> DataFrame:
    """Return the ``k`` most used non-staple ingredients per region, with their share of its recipes.

    Ties are broken by name. The denominator includes all recipes in the region, even those without ingredients.
    """
    tables = Warehouse(spark, folder)
    return marts.top_ingredients_by_region(tables, recipe_regions(tables), k, staples)


def top_recipes_by_nutrient(
    spark: SparkSession, folder: str, *, k: int = marts.TOP_K
) -> DataFrame:
    """Return the top ``k`` recipes for each of the eight nutrients, with ingredients and instructions for display.

    Ties are broken by lowest id. Outliers are not filtered out; use ``nutrient_outliers`` to list them.
    """
    return marts.top_recipes_by_nutrient(Warehouse(spark, folder), k)


def diet_options_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions by the number of matching recipes for each diet."""
    tables = Warehouse(spark, folder)
    return marts.diet_options_by_region(tables, recipe_regions(tables))


def avg_nutrients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recipe count and the mean of each nutrient per region, ignoring null values."""
    tables = Warehouse(spark, folder)
    return marts.avg_nutrients_by_region(tables, recipe_regions(tables))


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report data completeness per region and the number of recipes excluded from the regional marts.

    Alongside ``total_recipes``, counts recipes with a ``silver_recipes`` row, with ingredients and with all eight
    nutrients. Stored recipes without a region are counted under ``__none__``.
    """
    tables = Warehouse(spark, folder)
    completeness = tables["silver_recipes"].select(
        "recipe_id", (~has_missing_nutrient()).alias("complete")
    )
    return (
        recipe_regions(tables)
        .join(completeness, "recipe_id", "full")
        .join(count_links(tables, INGREDIENT, "ingredients"), "recipe_id", "left")
        .groupBy(F.coalesce("region", F.lit(NULL_SENTINEL)).alias("region"))
        .agg(
            F.count("*").alias("total_recipes"),
            F.count("complete").alias("with_core_row"),
            F.count("ingredients").alias("with_ingredients"),
            F.count_if("complete").alias("with_all_nutrients"),
        )
    )
