"""Dry runs of the silver load and the targeted silver repair jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs import backlog, corrections, repair, silver
from larder.jobs.marks import build_watermark_change
from larder.operators.keyed import union_all, with_membership_flag
from larder.plans.star import join_links_to_dimension, recipe_tags, recipes_with_lists
from larder.schemas import (
    CUISINE,
    DIET,
    DIMENSIONS,
    INGREDIENT,
    LINK_TABLES,
    LOAD_KEY,
    SILVER_TABLES,
    Dimension,
)
from larder.sources.literals import literal_table
from larder.sources.warehouse import Warehouse
from larder.vocabulary import NUTRIENT_COLUMNS


def build_silver(
    spark: SparkSession, folder: str, *, assumed_mark: datetime | None = None
) -> DataFrame:
    """Merge pending bronze rows into silver and return the denormalized recipes.

    A recipe's latest valid row overwrites its core row and all its links, even if it has null values or no links.
    All other recipes are unchanged.
    """
    warehouse = create_trial_with_watermark(spark, folder, assumed_mark)
    silver.load_silver(spark, warehouse.folder)
    return recipes_with_lists(warehouse.reopen().read_together(*SILVER_TABLES))


def backfill_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from all of bronze and return the denormalized recipes."""
    warehouse = Warehouse(spark, folder).trial()
    silver.load_silver(spark, warehouse.folder, backfill=True)
    return recipes_with_lists(warehouse.reopen().read_together(*SILVER_TABLES))


def drain_bronze_backlog(
    spark: SparkSession,
    folder: str,
    *,
    batch_size: int = backlog.BATCH_SIZE,
    assumed_mark: datetime | None = None,
) -> DataFrame:
    """Merge pending bronze rows in bounded batches and return the progress log of per-batch counts and cursors."""
    warehouse = create_trial_with_watermark(spark, folder, assumed_mark)
    backlog.drain_backlog(spark, warehouse.folder, batch_size)
    return warehouse.reopen()["load_progress"]


def roll_back_runs(
    spark: SparkSession, folder: str, *, batch_ids: Sequence[int] | None = None
) -> DataFrame:
    """Backfill silver, roll back crawl runs, and label each recipe ``kept``, ``restored`` or ``deleted``.

    ``batch_ids`` defaults to the runs marked as failed in the ledger.
    """
    warehouse = Warehouse(spark, folder).trial()
    silver.load_silver(spark, warehouse.folder, backfill=True)
    before = warehouse.reopen()
    after = warehouse.reopen()
    if batch_ids is None:
        runs = before["crawl_batches"].filter("status = 'failed'")
    else:
        runs = literal_table(spark, zip(batch_ids), "batch_id bigint")
    corrections.roll_back_runs(after, runs)

    old_versions, new_versions = (
        view["silver_recipes"].select("recipe_id", "source_loaded_at")
        for view in (before, after)
    )
    actions = old_versions.join(
        new_versions.toDF("recipe_id", "source_now"), "recipe_id", "left"
    ).selectExpr(
        "recipe_id",
        "if(source_now IS NULL, 'deleted', if(source_now = source_loaded_at, 'kept', 'restored')) AS rollback_action",
    )
    return actions.join(
        recipes_with_lists(after.read_together(*SILVER_TABLES)), "recipe_id", "left"
    )


def recover_late_rows(
    spark: SparkSession, folder: str, *, assumed_mark: datetime | None = None
) -> DataFrame:
    """Merge late-arriving rows behind the watermark into silver and return those recipes, denormalized."""
    before = create_trial_with_watermark(spark, folder, assumed_mark)
    after = before.reopen()
    repair.recover_late_rows(after)
    merged = {
        name: after.appended_since(before, name)
        for name in ("silver_recipes", *LINK_TABLES)
    }
    return recipes_with_lists(
        merged | {dimension.table: after[dimension.table] for dimension in DIMENSIONS}
    )


def prune_orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links removed from silver because their recipe or dimension row is missing."""
    warehouse = Warehouse(spark, folder).trial()
    repair.prune_orphan_links(warehouse)
    return warehouse["rejected_links"]


def quarantine_invalid_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze rows that fail validation, with their rejection reasons.

    A valid row has a title and no negative nutrient values after rounding. Malformed JSON and unknown tags do
    not cause rejection.
    """
    warehouse = Warehouse(spark, folder).trial()
    repair.split_bronze(warehouse)
    return warehouse["rejected_loads"].select(
        *LOAD_KEY, "batch_id", "blank_title", "negative_nutrients"
    )


def upsert_silver_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all of bronze into the core table and label each row ``inserted``, ``updated`` or ``kept``."""
    before = Warehouse(spark, folder).trial()
    after = before.reopen()
    repair.reload_core(after)
    merged = after.appended_since(before, "silver_recipes").select("recipe_id")
    merged = with_membership_flag(
        merged, before["silver_recipes"].select("recipe_id"), "existed"
    )
    action = (
        F.when(F.col("existed"), "updated")
        .when(~F.col("existed"), "inserted")
        .otherwise("kept")
    )
    return (
        after["silver_recipes"]
        .join(merged, "recipe_id", "left")
        .select(
            "recipe_id",
            "title",
            "instructions_text",
            *NUTRIENT_COLUMNS,
            action.alias("merge_action"),
        )
    )


def seed_cuisine_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Seed missing standard cuisines and return the cuisine dimension with an ``is_new`` flag."""
    warehouse = Warehouse(spark, folder).trial()
    warehouse.create_missing(CUISINE.table)
    existing_names = warehouse[CUISINE.table].select("cuisine_name")
    silver.seed_cuisines(warehouse)
    warehouse.publish()
    cuisines = with_membership_flag(
        warehouse[CUISINE.table], existing_names, "was_stored"
    )
    return cuisines.selectExpr(
        "cuisine_name", "cuisine_id", "region", "NOT was_stored AS is_new"
    )


def grow_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Add names from bronze to the diet and ingredient dimensions.

    Returns all members of both dimensions, with ``is_new`` and ``in_batch`` flags.
    """
    before = Warehouse(spark, folder).trial()
    after = before.reopen()
    incoming = repair.grow_dimensions(after)

    def get_members(dimension: Dimension) -> DataFrame:
        existing_names = before[dimension.table].select(dimension.name_column)
        return with_membership_flag(
            after[dimension.table], existing_names, "was_stored"
        ).selectExpr(
            f"'{dimension.kind}' AS dimension",
            f"{dimension.name_column} AS member_name",
            f"{dimension.id_column} AS member_id",
            "NOT was_stored AS is_new",
        )

    return with_membership_flag(
        get_members(DIET).union(get_members(INGREDIENT)), incoming, "in_batch"
    )


def replace_recipe_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the tags of every recipe in bronze and return all cuisine and diet links with a ``replaced`` flag."""
    warehouse = Warehouse(spark, folder).trial()
    repair.reload_tags(warehouse)
    links = union_all(
        recipe_tags(warehouse, d).selectExpr(
            "recipe_id", f"'{d.kind}' AS tag_kind", f"{d.name_column} AS tag"
        )
        for d in (CUISINE, DIET)
    )
    return with_membership_flag(
        links, repair.get_ids_to_reload(warehouse["bronze_recipes"]), "replaced"
    )


def replace_recipe_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the ingredients of every recipe in bronze and return all ingredient links with a ``replaced`` flag."""
    warehouse = Warehouse(spark, folder).trial()
    repair.reload_ingredients(warehouse)
    links = join_links_to_dimension(warehouse, INGREDIENT).select(
        "recipe_id", "ingredient_name", "amount", "unit"
    )
    return with_membership_flag(
        links, repair.get_ids_to_reload(warehouse["bronze_recipes"]), "replaced"
    )


def reclean_ingredient_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the current cleaning rules to stored ingredient names, merge duplicates, and return the links."""
    warehouse = Warehouse(spark, folder).trial()
    links = repair.reclean_ingredients(warehouse)
    links_with_names = links.join(warehouse[INGREDIENT.table], "ingredient_id")
    return links_with_names.select(
        "recipe_id", "ingredient_name", "amount", "unit", "merged_links"
    )


def create_trial_with_watermark(
    spark: SparkSession, folder: str, assumed_mark: datetime | None
) -> Warehouse:
    """Create a trial warehouse with the folder's stored watermark, falling back to ``assumed_mark`` if given."""
    warehouse = Warehouse(spark, folder).trial()
    if assumed_mark and "load_marks" not in warehouse:
        warehouse.publish(build_watermark_change(spark, assumed_mark))
    return warehouse
