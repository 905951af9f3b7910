"""Bronze to silver: clean pending rows and merge them into the core, dimension and link tables.

Each load writes only the recipes it changes. The seven tables are published atomically before the watermark
advances, so a crash in between results in an idempotent replay.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.recipes import is_valid
from larder.functions.times import from_micros
from larder.jobs.marks import read_watermark, build_watermark_change
from larder.jobs.run_log import StageRun, logged_stage
from larder.operators.dimensions import find_new_members, surrogate_id, with_member_ids
from larder.operators.keyed import require_unique
from larder.operators.versions import build_replacement_load
from larder.plans import cleaning
from larder.rules import DEFAULT_RULES, NameRules
from larder.schemas import (
    CUISINE,
    DIET,
    DIMENSIONS,
    INGREDIENT,
    LOAD_KEY,
    SILVER_TABLES,
    Dimension,
)
from larder.session import run_concurrently
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.literals import literal_table
from larder.sources.scratch import staged
from larder.sources.warehouse import Append, Change, Warehouse


class LoadSummary(NamedTuple):
    """A load's distinct bronze row count, invalid row count, and latest ``loaded_at``."""

    rows_read: int
    rows_skipped: int
    last_loaded_at: datetime | None

    @property
    def counts(self) -> dict[str, int]:
        """Return the row counts in run log format."""
        return {"rows_read": self.rows_read, "rows_skipped": self.rows_skipped}


def load_silver(
    spark: SparkSession,
    warehouse_folder: str,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
    backfill: bool = False,
) -> Mapping[str, int]:
    """Merge bronze rows newer than the watermark into silver, advance the watermark, and return the row counts.

    With ``backfill``, silver is rebuilt from the full bronze history, for example after a settings change.
    Readers see the old tables until the new ones are complete.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    with logged_stage(warehouse, "silver") as run:
        if backfill:
            warehouse.start_empty(*SILVER_TABLES, "load_marks")
        summary = merge_pending_rows(warehouse, settings)
        run.counts = summary.counts
        run.finish(
            *(
                [build_watermark_change(spark, summary.last_loaded_at)]
                if summary.rows_read
                else []
            )
        )
    return run.counts


def merge_pending_rows(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> LoadSummary:
    """Run the first load phase: merge pending rows into silver, quarantine invalid rows, and publish.

    Counts are logged with status ``merged`` in the same commit, so they persist even if the run is then killed.
    """
    run = StageRun(warehouse, "silver")
    warehouse.create_missing(*SILVER_TABLES)
    watermark = read_watermark(warehouse)
    pending = warehouse.bronze_after(watermark)
    summary, partitions, columns, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: summarize_load(pending),
            lambda: warehouse.bronze_partitions(watermark),
            lambda: cleaning.silver_columns(with_stored_rules(warehouse, settings)),
            lambda: seed_cuisines(warehouse, settings),
        ],
    )
    if summary.rows_read:
        run.counts = summary.counts
        with staged(
            cleaning.get_latest_valid_rows(pending, partitions=partitions).select(
                columns
            )
        ) as recipes:
            merge_recipes(
                warehouse,
                recipes,
                build_quarantine_change(warehouse, pending),
                run.entry("merged"),
            )
    warehouse.publish()
    return summary


def load_stored_rules(warehouse: Warehouse) -> NameRules:
    """Load the cleaning rules from ``name_rules``, or return the defaults if the table does not exist."""
    return (
        NameRules.from_table(warehouse["name_rules"])
        if "name_rules" in warehouse
        else DEFAULT_RULES
    )


def with_stored_rules(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> CleaningSettings:
    """Return ``settings``, falling back to the warehouse's rules if none are set."""
    return (
        settings
        if settings.rules
        else replace(settings, rules=load_stored_rules(warehouse))
    )


def summarize_load(bronze: DataFrame) -> LoadSummary:
    """Count bronze rows without reading their JSON columns."""
    distinct_rows = bronze.select(*LOAD_KEY, (~is_valid()).alias("invalid")).distinct()
    rows_read, rows_skipped, max_loaded_micros = distinct_rows.agg(
        F.count("*"), F.count_if("invalid"), F.unix_micros(F.max("loaded_at"))
    ).first()
    return LoadSummary(rows_read, rows_skipped, from_micros(max_loaded_micros))


def seed_cuisines(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> None:
    """Insert configured cuisines missing from the dimension. Existing rows are kept even if their region differs."""
    warehouse.create_missing(CUISINE.table)
    missing = settings.region_of_cuisine
    for row in (
        warehouse[CUISINE.table].filter(F.col("cuisine_name").isin(*missing)).collect()
    ):
        missing.pop(row.cuisine_name, None)
    if missing:
        members = literal_table(
            warehouse.spark, missing.items(), "cuisine_name string, region string"
        )
        members = members.coalesce(1).withColumn(
            "cuisine_id", surrogate_id("cuisine_name")
        )
        write_and_validate(warehouse, Append(CUISINE.table, members))


def merge_recipes(
    warehouse: Warehouse,
    recipes: DataFrame,
    *also: Change,
    replaced: DataFrame | None = None,
) -> None:
    """Upsert cleaned recipes (one row per recipe) and replace their links. The caller must publish the changes.

    IDs that appear in ``replaced`` but not in ``recipes`` are deleted.
    """
    keys = recipes.select("recipe_id") if replaced is None else replaced
    write_and_validate(
        warehouse,
        build_core_change(
            recipes if replaced is None else build_replacement_load(recipes, keys)
        ),
        *build_tag_changes(warehouse, recipes, keys),
        *build_ingredient_changes(warehouse, recipes, keys),
        *also,
    )


def build_quarantine_change(warehouse: Warehouse, bronze: DataFrame) -> Append:
    """Build the change that appends invalid rows to ``rejected_loads`` without duplicates."""
    return warehouse.append_absent("rejected_loads", cleaning.rejected_loads(bronze))


def build_core_change(recipes: DataFrame) -> Append:
    """Build the change that upserts the recipes' core rows, all with the same ``updated_at``."""
    return Append(
        "silver_recipes", recipes.withColumn("updated_at", F.lit(datetime.now(UTC)))
    )


def build_tag_changes(
    warehouse: Warehouse, recipes: DataFrame, keys: DataFrame
) -> list[Change]:
    """Build the changes that replace the recipes' tags. Unknown cuisines are dropped; unknown diets are added."""
    cuisines = recipes.select(
        "recipe_id", F.explode("cuisines").alias(CUISINE.name_column)
    )
    diets = recipes.select("recipe_id", F.explode("diets").alias(DIET.name_column))
    known_cuisines = cuisines.join(warehouse[CUISINE.table], CUISINE.name_column)
    return [
        Append(CUISINE.links, build_replacement_load(known_cuisines, keys)),
        *_build_link_changes(warehouse, DIET, diets, keys),
    ]


def build_ingredient_changes(
    warehouse: Warehouse, recipes: DataFrame, keys: DataFrame
) -> list[Change]:
    """Build the changes that replace the recipes' ingredient links and add new names to the dimension."""
    return _build_link_changes(
        warehouse,
        INGREDIENT,
        recipes.select("recipe_id", F.inline("ingredients")),
        keys,
    )


def build_dimension_change(
    warehouse: Warehouse, dimension: Dimension, names: DataFrame
) -> Append:
    """Build the change that appends new members to a dimension."""
    new_members = find_new_members(
        names.select(dimension.name_column), warehouse[dimension.table], dimension
    )
    return Append(dimension.table, new_members)


def write_and_validate(warehouse: Warehouse, *changes: Change) -> None:
    """Write changes, and raise ``ValueError`` if a dimension that received rows has duplicate IDs or names."""
    row_counts = warehouse.write(*changes)
    require_unique(
        {
            f"{dimension.table}.{column}": (warehouse[dimension.table], [column])
            for dimension in DIMENSIONS
            if row_counts.get(dimension.table)
            for column in (dimension.id_column, dimension.name_column)
        }
    )


def _build_link_changes(
    warehouse: Warehouse, dimension: Dimension, links: DataFrame, keys: DataFrame
) -> list[Change]:
    links_with_ids = with_member_ids(links, warehouse[dimension.table], dimension)
    return [
        build_dimension_change(warehouse, dimension, links),
        Append(dimension.links, build_replacement_load(links_with_ids, keys)),
    ]
