"""Reports on the output of each bronze cleaning step and the effectiveness of the cleaning rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import recipes
from larder.functions.binding import explode_non_null
from larder.functions.names import clean_name, explain_name
from larder.functions.text import fold
from larder.jobs.silver import load_stored_rules, with_stored_rules
from larder.operators.edit_distance import edit_distance_join
from larder.operators.frequent_items import find_heavy_hitters
from larder.operators.keyed import first_per_key
from larder.plans import cleaning
from larder.schemas import LOAD_KEY, TABLES
from larder.session import task_count
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize
from larder.sources.warehouse import Warehouse


def clean_ingredient_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct raw ingredient name to its ``clean_name``, or null if the rules reject it.

    Names are deduplicated first so each is cleaned only once. See ``larder.functions.names`` for the stages.
    """
    tables = Warehouse(spark, folder)
    names = cleaning.extract_raw_names(tables["bronze_recipes"]).distinct()
    return names.withColumn(
        "clean_name", clean_name("raw_name", load_stored_rules(tables))
    )


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw unit with its normalized form and the number of ingredient items that use it."""
    unit_counts = cleaning.count_item_values(
        Warehouse(spark, folder)["bronze_recipes"], "unit", "raw_unit"
    )
    return unit_counts.select(
        "raw_unit", recipes.normalize_unit("raw_unit").alias("unit"), "item_count"
    )


def normalize_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load's normalized, deduplicated cuisine and diet tags, indexed in their original order."""
    tags_by_kind = F.create_map(
        F.lit("cuisine"), recipes.cuisine_tags(), F.lit("diet"), recipes.diet_tags()
    )
    return (
        _read_loads(spark, folder, "cuisines", "diets")
        .distinct()
        .select(*LOAD_KEY, F.explode(tags_by_kind).alias("tag_kind", "tags"))
        .select(*LOAD_KEY, "tag_kind", F.posexplode("tags").alias("tag_index", "tag"))
        .select(*LOAD_KEY, "tag_kind", "tag", "tag_index")
    )


def flatten_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate and count the instruction steps of each load. Malformed JSON yields no steps."""
    loads = cleaning.deduplicate_wide_loads(
        _read_loads(spark, folder, "instructions_raw")
    )
    loads = loads.withColumn("steps", recipes.instruction_steps())
    text = recipes.instructions_text("steps").alias("instructions_text")
    return loads.select(*LOAD_KEY, text, F.size("steps").alias("step_count"))


def extract_recipe_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each load's recognized ingredients with amount and normalized unit, deduplicated by clean name.

    If several items in a load share a clean name, the first provides the amount and unit. Amounts are neither
    summed nor converted.
    """
    ingredients = recipes.clean_ingredients(with_stored_rules(Warehouse(spark, folder)))
    loads = cleaning.deduplicate_wide_loads(
        _read_loads(spark, folder, "extended_ingredients")
    )
    return loads.select(*LOAD_KEY, F.inline(ingredients))


def unknown_cuisine_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return tags missing from the fixed cuisine dimension, with counts of the affected recipes.

    Frequent tags are candidates to add to the dimension. ``unplaced_recipes`` counts the tag's recipes that have
    no known cuisine tag in any load.
    """
    tables = Warehouse(spark, folder)
    tags = tables["bronze_recipes"].select(
        "recipe_id", F.explode(recipes.cuisine_tags()).alias("tag")
    )
    known_tags = tables["dim_cuisines"].select(F.col("cuisine_name").alias("tag"))
    matched = (
        tags.join(known_tags, "tag", "left_semi")
        .select("recipe_id")
        .distinct()
        .withColumn("placed", F.lit(True))
    )
    return (
        tags.join(known_tags, "tag", "left_anti")
        .distinct()
        .join(matched, "recipe_id", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("recipe_count"),
            F.count_if(F.isnull("placed")).alias("unplaced_recipes"),
        )
    )


def name_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the items and distinct names each rule matches, to find unused, shadowed and overly broad rules."""
    tables = Warehouse(spark, folder)
    rules = load_stored_rules(tables)
    matched_rule_ids = explain_name("raw_name", rules)["rule_ids"]
    hits = (
        _count_raw_names(tables)
        .select(F.explode(matched_rule_ids).alias("rule_id"), "item_count")
        .groupBy("rule_id")
        .agg(F.sum("item_count").alias("item_count"), F.count("*").alias("name_count"))
    )
    all_rules = literal_table(spark, rules.rules, TABLES["name_rules"].ddl)
    return all_rules.join(hits, "rule_id", "left").fillna(
        0, ["item_count", "name_count"]
    )


def name_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected items and distinct raw names per reason, with the most frequent name as an example."""
    tables = Warehouse(spark, folder)
    reason = explode_non_null(
        explain_name("raw_name", load_stored_rules(tables))["reject_reason"]
    )
    rejected = _count_raw_names(tables).withColumn("reject_reason", reason)
    return rejected.groupBy("reject_reason").agg(*_name_aggregates("raw_name"))


def word_boundary_rule_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw names whose cleaned value would change if rules matched only at word boundaries."""
    tables = Warehouse(spark, folder)
    rules = load_stored_rules(tables)
    results = F.struct(
        clean_name("raw_name", rules).alias("default_name"),
        clean_name("raw_name", rules, whole_words=True).alias("boundary_name"),
    )

    def is_changed(names: Column) -> Column:
        return ~names["default_name"].eqNullSafe(names["boundary_name"])

    return _count_raw_names(tables).select(
        "raw_name", F.inline(F.filter(F.array(results), is_changed)), "item_count"
    )


def suggest_name_rules(
    spark: SparkSession, folder: str, *, min_names: int = 5
) -> DataFrame:
    """Suggest prefixes and suffixes as candidates for new cleaning rules.

    A phrase qualifies if removing it maps at least ``min_names`` cleaned names to more frequent names. Candidates
    need manual review, since a phrase may be noise or may distinguish two ingredients.
    """
    tables = Warehouse(spark, folder)
    cleaned = _count_raw_names(tables).withColumn(
        "name", explode_non_null(clean_name("raw_name", load_stored_rules(tables)))
    )
    name_counts = materialize(
        cleaned.groupBy("name").agg(F.sum("item_count").alias("item_count"))
    )
    splits = (
        name_counts.filter(F.col("name").contains(" "))
        .withColumn(
            "words", F.explode(F.sequence(F.lit(1), F.regexp_count("name", F.lit(" "))))
        )
        .withColumn("head", F.expr("substring_index(name, ' ', words)"))
        .withColumn("tail", F.substr("name", F.length("head") + 2))
    )
    rules_expr = "stack(2, 'strip_prefix', head || ' ', tail, 'cut_from', ' ' || tail, head) AS (rule_kind, phrase, rest)"
    return (
        splits.selectExpr("name", "item_count", rules_expr)
        .join(name_counts.toDF("rest", "rest_count"), "rest")
        .filter("rest_count > item_count")
        .groupBy("rule_kind", "phrase")
        .agg(*_name_aggregates("name"))
        .filter(F.col("name_count") >= min_names)
    )


def match_unknown_names(
    spark: SparkSession, folder: str, *, max_distance: int = 2, min_length: int = 5
) -> DataFrame:
    """Fuzzy-match raw names missing from the ingredient dimension to the closest known ingredient, if any.

    Selects the smallest edit distance and breaks ties by name. Short names are excluded because they are within a
    few edits of many unrelated names.
    """
    tables = Warehouse(spark, folder)
    ingredients = tables["dim_ingredients"]
    unknown_names = materialize(
        cleaning.count_item_values(tables["bronze_recipes"], "nameClean", "raw_name")
        .groupBy(fold("raw_name").alias("unknown_name"))
        .agg(F.sum("item_count").alias("item_count"))
        .filter(F.length("unknown_name") >= min_length)
        .join(
            ingredients, F.col("unknown_name") == F.col("ingredient_name"), "left_anti"
        )
    )
    matches = edit_distance_join(
        unknown_names, "unknown_name", ingredients, "ingredient_name", max_distance
    )
    best_matches = first_per_key(
        matches, ["unknown_name"], ["distance", "ingredient_name"]
    )
    return best_matches.select(
        "unknown_name", "ingredient_id", "ingredient_name", "distance", "item_count"
    )


def approx_frequent_raw_names(
    spark: SparkSession, folder: str, *, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find frequent raw ingredient names in bounded memory, as candidates for the staples list.

    Every name that accounts for at least ``min_share`` of all items is reported. ``error`` bounds the count error
    as a fraction of all items.
    """
    names = cleaning.extract_raw_names(
        Warehouse(spark, folder)["bronze_recipes"]
    ).select(fold("raw_name").alias("raw_name"))
    return find_heavy_hitters(
        names.filter("raw_name != ''"), "raw_name", min_share, error
    )


def _read_loads(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return Warehouse(spark, folder)["bronze_recipes"].select(*LOAD_KEY, *columns)


def _count_raw_names(tables: Warehouse) -> DataFrame:
    """Count raw names and repartition across all tasks, since the data is small but expensive to clean."""
    name_counts = cleaning.count_item_values(
        tables["bronze_recipes"], "nameClean", "raw_name"
    )
    return name_counts.repartition(task_count(tables.spark))


def _name_aggregates(name_column: str) -> list[Column]:
    """Build aggregates over distinct names: total ``item_count``, number of names and most frequent name."""
    return [
        F.sum("item_count").alias("item_count"),
        F.count("*").alias("name_count"),
        F.min_by(name_column, F.struct(-F.col("item_count"), name_column)).alias(
            "example_name"
        ),
    ]
