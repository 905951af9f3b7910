"""Build the four gold marts and a digest that combines their metrics.

Ingredients are unique per recipe, and regions and diets are deduplicated, so distinct counts are not needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import percentage, ratio
from larder.operators.keyed import top_k_per_group, union_all
from larder.plans.star import (
    Tables,
    concat_distinct_names,
    unpivot_nutrients,
    explode_nutrients,
    recipe_tags,
)
from larder.schemas import CLEAN_AMOUNT_TYPE, DIET, MEAN_TYPE
from larder.sources.literals import literal_table
from larder.vocabulary import NUTRIENT_COLUMNS, STAPLES

TOP_K = 5
DIGEST_KEY = ("mart", "group_name", "item")
MART_NAMES = (
    "top_ingredients_by_region",
    "top_recipes_by_nutrient",
    "diet_options_by_region",
    "avg_nutrients_by_region",
)


def count_recipes_by_region(regions: DataFrame) -> DataFrame:
    """Count ``total_recipes`` per region, including recipes without ingredients."""
    return regions.groupBy("region").agg(F.count("*").alias("total_recipes"))


def regional_ingredient_counts(
    tables: Tables, regions: DataFrame, without: Sequence[str] = ()
) -> DataFrame:
    """Compute ``recipe_count`` per region and ingredient, excluding the ingredients named in ``without``.

    A broadcast anti join on one id per excluded name drops their links before the shuffle. The remaining names
    are joined after aggregation, when no ingredient is a hot key any more.
    """
    links = tables["recipe_ingredients"]
    ingredients = tables["dim_ingredients"]
    if without:
        excluded = ingredients.filter(F.col("ingredient_name").isin(list(without)))
        links = links.join(F.broadcast(excluded), "ingredient_id", "left_anti")
    regional_links = links.join(regions, "recipe_id")
    counts = regional_links.groupBy("region", "ingredient_id").agg(
        F.count("*").alias("recipe_count")
    )
    return counts.join(ingredients, "ingredient_id")


def rank_ingredients(counts: DataFrame, totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most used ingredients per region, with the percentage of its recipes that use each."""
    top_ingredients = top_k_per_group(
        counts, ["region"], [F.desc("recipe_count"), "ingredient_name"], k
    )
    frequency_pct = percentage("recipe_count", "total_recipes").alias("frequency_pct")
    return top_ingredients.join(totals, "region").select(
        "region",
        "ingredient_name",
        "recipe_count",
        "total_recipes",
        frequency_pct,
        "rank",
    )


def top_ingredients_by_region(
    tables: Tables, regions: DataFrame, k: int = TOP_K, staples: Sequence[str] = STAPLES
) -> DataFrame:
    """Return the ``k`` most used ingredients per region, excluding staples."""
    counts = regional_ingredient_counts(tables, regions, without=staples)
    return rank_ingredients(counts, count_recipes_by_region(regions), k)


def top_recipes_by_nutrient(tables: Tables, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` recipes for each nutrient, with their ingredients and instructions.

    Ranking takes one scan of the nutrient columns, with each task emitting ``k`` rows per nutrient. The result has
    at most ``8 * k`` rows, so its ids can be pushed down as a filter into the recipe text and link scans.
    """
    recipes = tables["silver_recipes"]
    nutrient_values = unpivot_nutrients(recipes, "recipe_id")
    ranked = top_k_per_group(
        nutrient_values, ["nutrient"], [F.desc("nutrient_value"), "recipe_id"], k
    )
    top_rows = ranked.select(
        "nutrient", "recipe_id", "nutrient_value", "rank"
    ).collect()
    schema = f"nutrient string, recipe_id bigint, nutrient_value {CLEAN_AMOUNT_TYPE}, rank bigint"
    top_recipes = literal_table(recipes.sparkSession, top_rows, schema)
    is_top_recipe = F.col("recipe_id").isin([row.recipe_id for row in top_rows])
    links = (
        tables["recipe_ingredients"]
        .filter(is_top_recipe)
        .join(tables["dim_ingredients"], "ingredient_id")
    )
    ingredients = links.groupBy("recipe_id").agg(
        concat_distinct_names("ingredient_name").alias("ingredients")
    )
    return (
        recipes.filter(is_top_recipe)
        .join(F.broadcast(top_recipes), "recipe_id")
        .join(F.broadcast(ingredients), "recipe_id", "left")
        .select(
            "nutrient",
            "recipe_id",
            "title",
            "nutrient_value",
            "ingredients",
            "instructions_text",
            "rank",
        )
    )


def diet_options_by_region(tables: Tables, regions: DataFrame) -> DataFrame:
    """Rank regions by recipe count for each diet, including every region with a matching recipe."""
    links = recipe_tags(tables, DIET).join(regions, "recipe_id")
    counts = links.groupBy("diet_name", "region").agg(
        F.count("*").alias("recipe_count")
    )
    rank = F.row_number().over(
        Window.partitionBy("diet_name").orderBy(F.desc("recipe_count"), "region")
    )
    return counts.select(
        "diet_name", "region", "recipe_count", rank.cast("bigint").alias("rank")
    )


def nutrient_totals() -> list[Column]:
    """Return additive aggregates: ``recipe_count``, plus ``sum_`` and ``count_`` columns for each nutrient."""
    return [
        F.count("*").alias("recipe_count"),
        *(F.sum(column).alias(f"sum_{column}") for column in NUTRIENT_COLUMNS),
        *(F.count(column).alias(f"count_{column}") for column in NUTRIENT_COLUMNS),
    ]


def mean_from_totals(column: str) -> Column:
    """Compute the mean of a nutrient's non-null values from the ``nutrient_totals`` columns."""
    return ratio(F.col(f"sum_{column}"), F.col(f"count_{column}"))


def region_means(totals: DataFrame) -> DataFrame:
    """Build the average nutrients mart from per-region ``nutrient_totals``."""
    means = (
        mean_from_totals(column).alias(f"avg_{column}") for column in NUTRIENT_COLUMNS
    )
    return totals.select("region", "recipe_count", *means)


def avg_nutrients_by_region(tables: Tables, regions: DataFrame) -> DataFrame:
    """Compute the recipe count and the mean of each nutrient per region."""
    regional_recipes = tables["silver_recipes"].join(regions, "recipe_id")
    return region_means(regional_recipes.groupBy("region").agg(*nutrient_totals()))


def build_regional_marts(
    tables: Tables, regions: DataFrame, k: int, staples: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the three marts that depend on recipe regions, keyed by table name."""
    return {
        "top_ingredients_by_region": top_ingredients_by_region(
            tables, regions, k, staples
        ),
        "diet_options_by_region": diet_options_by_region(tables, regions),
        "avg_nutrients_by_region": avg_nutrients_by_region(tables, regions),
    }


def digest(gold: Tables) -> DataFrame:
    """Union the metrics of all four marts as rows of ``mart``, ``group_name``, ``item``, ``value`` and ``rank``."""
    means = explode_nutrients(
        mean=lambda column: F.col(f"avg_{column}"), rank=lambda _: F.lit(None)
    )
    columns_by_mart = {
        "top_ingredients_by_region": (
            "region",
            "ingredient_name",
            "frequency_pct",
            "rank",
        ),
        "top_recipes_by_nutrient": ("nutrient", "recipe_id", "nutrient_value", "rank"),
        "diet_options_by_region": ("diet_name", "region", "recipe_count", "rank"),
        "avg_nutrients_by_region": ("region", means),
    }
    cast_exprs = (
        "string(item) AS item",
        f"CAST(value AS {MEAN_TYPE}) AS value",
        "bigint(rank) AS rank",
    )
    return union_all(
        gold[mart]
        .select(*columns)
        .toDF("group_name", "item", "value", "rank")
        .selectExpr(f"'{mart}' AS mart", "group_name", *cast_exprs)
        for mart, columns in columns_by_mart.items()
    )


def diff_digests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the digest rows that were ``added``, ``removed`` or ``changed``, with their old and new metrics."""
    metrics = F.struct("value", "rank")
    joined = old.select(*DIGEST_KEY, metrics.alias("old")).join(
        new.select(*DIGEST_KEY, metrics.alias("new")), list(DIGEST_KEY), "full"
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        *DIGEST_KEY,
        change_kind.alias("change_kind"),
        *(
            F.col(f"{version}.{field}").alias(f"{version}_{field}")
            for field in ("value", "rank")
            for version in ("old", "new")
        ),
    )
