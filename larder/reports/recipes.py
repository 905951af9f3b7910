"""Recipe search, display and duplicate detection reports."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import fold, collapse_whitespace, words
from larder.operators.baskets import to_baskets
from larder.operators.graphs import connected_components
from larder.operators.set_similarity import find_jaccard_pairs, find_one_item_extensions
from larder.operators.skew import label_duplicates
from larder.operators.text_search import search_bm25
from larder.plans.star import concat_distinct_names, join_links_to_dimension
from larder.schemas import CUISINE, DIET, INGREDIENT
from larder.session import ensure_min_partitions
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize
from larder.sources.warehouse import Warehouse
from larder.vocabulary import FORBIDDEN_WORDS

DEFAULT_PANTRY = (
    "salt",
    "black pepper",
    "water",
    "olive oil",
    "butter",
    "onion",
    "garlic",
    "tomato",
    "carrot",
    "potato",
    "egg",
    "milk",
    "flour",
    "sugar",
    "rice",
    "lemon",
)

HIGH_PROTEIN = {"protein_g": 20}
LOW_CARB = {"carbs_g": 30}


def recipe_finder(
    spark: SparkSession,
    folder: str,
    *,
    diets: Sequence[str] = ("vegetarian", "gluten free"),
    at_least: Mapping[str, float] = HIGH_PROTEIN,
    at_most: Mapping[str, float] = LOW_CARB,
) -> DataFrame:
    """Return recipes that match all ``diets`` and the inclusive nutrient bounds. Nulls never satisfy a bound.

    Diets match by exact name, and none implies another: a vegan tag does not make a recipe vegetarian.
    """
    warehouse = Warehouse(spark, folder)
    recipes = warehouse["silver_recipes"]
    for column, bound in at_least.items():
        recipes = recipes.filter(F.col(column) >= bound)
    for column, bound in at_most.items():
        recipes = recipes.filter(F.col(column) <= bound)
    if diets:
        tags = join_links_to_dimension(warehouse, DIET).filter(
            F.col("diet_name").isin(list(diets))
        )
        diet_matches = to_baskets(tags, "recipe_id", "diet_id").filter(
            F.size("items") == len(set(diets))
        )
        recipes = recipes.join(diet_matches, "recipe_id", "left_semi")
    return recipes.select(
        *dict.fromkeys(["recipe_id", "title", "calories_kcal", *at_least, *at_most])
    )


def recipe_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build one display row per recipe, with its ingredient, cuisine, region and diet lists.

    Each list is sorted by name, and is null if the recipe has no links to that dimension.
    """
    warehouse = Warehouse(spark, folder)
    aggregates_by_dimension = {
        INGREDIENT: (
            concat_distinct_names("ingredient_name").alias("ingredients"),
            F.count("*").alias("ingredient_count"),
        ),
        CUISINE: (
            concat_distinct_names("cuisine_name").alias("cuisines"),
            concat_distinct_names("region").alias("regions"),
        ),
        DIET: (concat_distinct_names("diet_name").alias("diets"),),
    }
    cards = warehouse["silver_recipes"].select("recipe_id", "title", "calories_kcal")
    for dimension, aggregates in aggregates_by_dimension.items():
        per_recipe = (
            join_links_to_dimension(warehouse, dimension)
            .groupBy("recipe_id")
            .agg(*aggregates)
        )
        cards = cards.join(per_recipe, "recipe_id", "left")
    return cards.fillna(0, ["ingredient_count"])


def pantry_match(
    spark: SparkSession,
    folder: str,
    *,
    pantry: Sequence[str] = DEFAULT_PANTRY,
    min_have: int = 2,
    max_missing: int = 3,
) -> DataFrame:
    """Return recipes that need at most ``max_missing`` ingredients outside ``pantry``, and list those ingredients.

    Names must match exactly, and amounts are ignored. ``min_have`` excludes short recipes that use too few
    pantry ingredients.
    """
    warehouse = Warehouse(spark, folder)
    in_pantry = F.col("ingredient_name").isin(list(pantry))
    matches = (
        join_links_to_dimension(warehouse, INGREDIENT)
        .groupBy("recipe_id")
        .agg(
            F.count_if(in_pantry).alias("have_count"),
            F.count_if(~in_pantry).alias("missing_count"),
            concat_distinct_names(F.when(~in_pantry, F.col("ingredient_name"))).alias(
                "missing_ingredients"
            ),
        )
        .filter(
            (F.col("have_count") >= min_have) & (F.col("missing_count") <= max_missing)
        )
    )
    return (
        warehouse["silver_recipes"]
        .select("recipe_id", "title")
        .join(matches, "recipe_id")
    )


def recipe_text_search(
    spark: SparkSession,
    folder: str,
    *,
    terms: Sequence[str] = ("crisp", "garlic", "skewers"),
    k: int = 20,
) -> DataFrame:
    """Search titles and instructions for ``terms`` and return the top ``k`` recipes by BM25 score."""
    recipes = Warehouse(spark, folder)["silver_recipes"]
    documents = ensure_min_partitions(
        recipes.select(
            "recipe_id", F.concat_ws(" ", "title", "instructions_text").alias("text")
        )
    )
    top_matches = search_bm25(documents, "recipe_id", "text", terms, k)
    return recipes.join(top_matches, "recipe_id").select(
        "rank", "recipe_id", "title", "score"
    )


def diet_tag_conflicts(
    spark: SparkSession,
    folder: str,
    *,
    forbidden: Mapping[str, Sequence[str]] = FORBIDDEN_WORDS,
) -> DataFrame:
    """Find recipes whose ingredients violate a diet tag. Uses whole words, so "egg" does not match "eggplant"."""
    warehouse = Warehouse(spark, folder)
    diet_word_pairs = [
        (diet, word)
        for diet, forbidden_words in forbidden.items()
        for word in forbidden_words
    ]
    forbidden_ingredients = (
        warehouse["dim_ingredients"]
        .withColumn("word", F.explode(words("ingredient_name")))
        .join(
            literal_table(spark, diet_word_pairs, "diet_name string, word string"),
            "word",
        )
        .join(warehouse["dim_diets"], "diet_name")
    )
    return (
        warehouse["recipe_ingredients"]
        .join(materialize(forbidden_ingredients), "ingredient_id")
        .join(warehouse["recipe_diets"], ["recipe_id", "diet_id"])
        .groupBy("recipe_id", "diet_name")
        .agg(concat_distinct_names("ingredient_name").alias("offending_ingredients"))
    )


def duplicate_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Find recipes with different ids but the same ingredients and title, ignoring title case and spacing.

    The marts count each duplicate separately. Returns one row per member of a duplicate group, with the group's
    lowest id as the one to keep.
    """
    warehouse = Warehouse(spark, folder)
    titles = warehouse["silver_recipes"].select(
        "recipe_id", collapse_whitespace(fold("title")).alias("title")
    )
    match_keys = to_baskets(
        warehouse["recipe_ingredients"], "recipe_id", "ingredient_id"
    ).join(titles, "recipe_id")
    duplicates = label_duplicates(match_keys, "recipe_id", ["title", "items"]).filter(
        "copies > 1"
    )
    return duplicates.selectExpr(
        "recipe_id", "first_owner AS kept_recipe_id", "copies AS group_size"
    )


def similar_recipes(
    spark: SparkSession,
    folder: str,
    *,
    threshold: Fraction = Fraction(4, 5),
    min_ingredients: int = 5,
) -> DataFrame:
    """Find all recipe pairs with near-duplicate ingredient sets, using exact Jaccard similarity.

    Returns one row per pair, with the lower id first. Recipes with fewer than ``min_ingredients`` ingredients are
    excluded because they tend to match by chance.
    """
    links = Warehouse(spark, folder)["recipe_ingredients"]
    pairs = find_jaccard_pairs(
        links, "recipe_id", "ingredient_id", threshold, min_ingredients
    )
    return pairs.toDF("recipe_a", "recipe_b", "shared_count", "jaccard")


def recipe_families(
    spark: SparkSession, folder: str, *, min_ingredients: int = 5
) -> DataFrame:
    """Cluster recipes into families: connected components of ingredient sets that are equal or one addition apart.

    This lets a listing show one recipe per family. The family id is its lowest recipe id. Recipes with no match or
    fewer than ``min_ingredients`` ingredients form singleton families.
    """
    baskets = to_baskets(
        Warehouse(spark, folder)["recipe_ingredients"], "recipe_id", "ingredient_id"
    )
    labelled = materialize(label_duplicates(baskets, "recipe_id", ["items"]))
    has_min_ingredients = F.size("items") >= min_ingredients
    distinct_sets = (
        labelled.filter(has_min_ingredients)
        .filter("recipe_id = first_owner")
        .selectExpr("recipe_id AS set_id", "items")
    )
    components = materialize(
        connected_components(find_one_item_extensions(distinct_sets))
    )

    node = (
        F.when(has_min_ingredients, F.col("first_owner"))
        .otherwise(F.col("recipe_id"))
        .alias("node")
    )
    members = labelled.select("recipe_id", node).join(components, "node", "left")
    members = members.select(
        "recipe_id", F.coalesce("component", "node").alias("family")
    )
    families = label_duplicates(members, "recipe_id", ["family"])
    return families.selectExpr(
        "recipe_id", "first_owner AS family_id", "copies AS family_size"
    )
