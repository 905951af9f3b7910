"""Transformations from bronze rows to cleaned silver recipes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import recipes
from larder.functions.binding import explode_non_null
from larder.functions.names import clean_name
from larder.functions.text import strip
from larder.operators.keyed import (
    broadcast_if_small,
    last_per_key,
    last_wide_row_per_key,
)
from larder.operators.ordering import with_row_numbers
from larder.schemas import LOAD_KEY
from larder.session import ensure_min_partitions
from larder.settings import CleaningSettings
from larder.sources.scratch import materialize


def assign_load_batches(bronze: DataFrame, batch_size: int) -> DataFrame:
    """Assign a 1-based ``batch_number`` to each distinct load key, ordered by load time and recipe ID."""
    order_cols = ["loaded_at", "recipe_id"]
    numbered = with_row_numbers(bronze.select(*order_cols).distinct(), order_cols)
    return numbered.selectExpr(
        *order_cols, f"(row_number - 1) div {batch_size:d} + 1 AS batch_number"
    )


def distinct_loads(bronze: DataFrame) -> DataFrame:
    """Deduplicate by load key. Rows with the same recipe and load time are identical, so any one can be kept."""
    return bronze.dropDuplicates(list(LOAD_KEY))


def deduplicate_wide_loads(bronze: DataFrame) -> DataFrame:
    """Deduplicate wide rows like ``distinct_loads``, but find duplicate keys first and shuffle only their rows."""
    dup_keys = broadcast_if_small(
        materialize(
            bronze.groupBy(*LOAD_KEY).count().filter("count > 1").select(*LOAD_KEY)
        )
    )
    unique_rows = ensure_min_partitions(bronze).join(
        dup_keys, list(LOAD_KEY), "left_anti"
    )
    return unique_rows.union(
        distinct_loads(bronze.join(dup_keys, list(LOAD_KEY), "left_semi"))
    )


def rejected_loads(bronze: DataFrame) -> DataFrame:
    """Return the distinct invalid rows in full, with ``blank_title`` and ``negative_nutrients`` as the reasons."""
    reasons = {
        "blank_title": recipes.has_blank_title(),
        "negative_nutrients": recipes.negative_nutrients(),
    }
    return distinct_loads(bronze.filter(~recipes.is_valid())).withColumns(reasons)


def get_latest_valid_rows(
    bronze: DataFrame, *columns: str, partitions: int | None = None
) -> DataFrame:
    """Return the latest valid row for each recipe, with its load key and the given columns (all by default).

    Cleaning runs after this step to avoid parsing JSON for outdated versions. For large inputs that include the
    JSON columns, pass ``partitions`` to repartition them; otherwise each task sorts everything it scans.
    """
    valid_rows = bronze.filter(recipes.is_valid())
    valid_rows = valid_rows.select(*LOAD_KEY, *columns) if columns else valid_rows
    if partitions:
        return last_wide_row_per_key(valid_rows, ["recipe_id"], "loaded_at", partitions)
    return last_per_key(valid_rows, ["recipe_id"], ["loaded_at"])


def find_late_loads(
    bronze: DataFrame, silver_core: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Find latest valid loads at or before the watermark that silver lacks. ``problem`` is missing or stale."""
    expected = get_latest_valid_rows(bronze, "batch_id").filter(
        F.col("loaded_at") <= F.lit(watermark)
    )
    # Imported rows have no source load time, so use their last update as an upper bound.
    stored = silver_core.selectExpr(
        "recipe_id",
        "coalesce(source_loaded_at, updated_at) AS stored_at",
        "'stale' AS problem",
    )
    return (
        expected.join(stored, "recipe_id", "left")
        .filter("stored_at IS NULL OR stored_at < loaded_at")
        .select(
            *LOAD_KEY,
            "batch_id",
            F.coalesce("problem", F.lit("missing")).alias("problem"),
        )
    )


def silver_columns(settings: CleaningSettings) -> list[Column]:
    """Return the silver projection: ``core_columns`` plus ``cuisines``, ``diets`` and ``ingredients`` arrays."""
    return [
        *core_columns(),
        recipes.cuisine_tags().alias("cuisines"),
        recipes.diet_tags().alias("diets"),
        recipes.clean_ingredients(settings).alias("ingredients"),
    ]


def core_columns() -> list[Column]:
    """Return columns for a bronze row's ID, load time, and cleaned title, instructions and nutrients."""
    return [
        F.col("recipe_id"),
        F.col("loaded_at").alias("source_loaded_at"),
        strip("title").alias("title"),
        recipes.instructions_text(recipes.instruction_steps()).alias(
            "instructions_text"
        ),
        *recipes.clean_nutrients(),
    ]


def extract_raw_names(bronze: DataFrame) -> DataFrame:
    """Extract the non-null ``raw_name`` of every ingredient item, including unrecognized items."""
    names = F.array_compact(recipes.ingredient_items("nameClean")["nameClean"])
    return ensure_min_partitions(bronze.select("extended_ingredients")).select(
        F.explode(names).alias("raw_name")
    )


def count_item_values(bronze: DataFrame, field: str, output_col: str) -> DataFrame:
    """Return each non-null value of an ingredient field as ``output_col``, with its ``item_count`` across loads."""
    loads = ensure_min_partitions(bronze.select(*LOAD_KEY, "extended_ingredients"))
    values = loads.select(
        *LOAD_KEY, recipes.ingredient_items(field)[field].alias("values")
    ).distinct()
    items = values.select(F.explode(F.array_compact("values")).alias(output_col))
    return items.groupBy(output_col).agg(F.count("*").alias("item_count"))


def extract_ingredient_names(
    bronze: DataFrame, settings: CleaningSettings
) -> DataFrame:
    """Return the cleaned ``ingredient_name`` for each distinct raw name among the recognized items."""
    items = recipes.recognized_items("nameClean")["nameClean"]
    raw_names = ensure_min_partitions(bronze.select("extended_ingredients")).select(
        F.explode(items).alias("raw_name")
    )
    cleaned_name = clean_name("raw_name", settings.rules, settings.whole_words)
    return raw_names.distinct().select(
        explode_non_null(cleaned_name).alias("ingredient_name")
    )
