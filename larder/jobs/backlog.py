"""Process a large bronze backlog in bounded, checkpointed steps.

Pending rows are ordered by load time and recipe ID, then split into numbered batches. The cursor is the key of the
last row in the last logged batch, so no rows are missed when thousands share a load time. Each step publishes silver
and its progress log atomically, so a failed step has no effect and can be retried.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.recipes import is_valid
from larder.functions.times import from_micros
from larder.jobs import silver
from larder.jobs.marks import read_watermark, build_watermark_change
from larder.jobs.run_log import logged_stage
from larder.operators.keyed import last_per_key, with_membership_flag
from larder.plans import cleaning
from larder.schemas import CUISINE, LOAD_KEY, SILVER_TABLES
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.scratch import staged, staging
from larder.sources.warehouse import Append, Warehouse

BATCH_SIZE = 500
BATCHES_PER_STEP = 2000


def drain_backlog(
    spark: SparkSession,
    warehouse_folder: str,
    batch_size: int = BATCH_SIZE,
    batches_per_step: int = BATCHES_PER_STEP,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
) -> Mapping[str, int]:
    """Merge published bronze rows past the cursor and watermark into silver, and return row and step counts.

    Each batch is logged in ``load_progress``. The resulting silver tables and watermark match those of ``load_silver``.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    with logged_stage(warehouse, "drain") as run:
        warehouse.create_missing(*SILVER_TABLES, "load_progress")
        settings = silver.with_stored_rules(warehouse, settings)
        silver.seed_cuisines(warehouse, settings)
        with staged(_assign_batch_numbers(warehouse, batch_size)) as backlog:
            first_batch, last_batch, row_count, max_loaded_micros = backlog.selectExpr(
                "min(batch_number)",
                "max(batch_number)",
                "count(*)",
                "unix_micros(max(loaded_at))",
            ).first()
            step_starts = (
                range(first_batch, last_batch + 1, batches_per_step)
                if row_count
                else ()
            )
            for start in step_starts:
                step_keys = backlog.filter(
                    F.col("batch_number").between(start, start + batches_per_step - 1)
                )
                _merge_step(warehouse, step_keys, settings)
        run.counts = {"rows_read": row_count, "steps": len(step_starts)}
        # After a restart, the backlog may be empty while the watermark still lags the cursor.
        cursor = (
            max_loaded_micros
            or warehouse["load_progress"]
            .selectExpr("unix_micros(max(last_loaded_at))")
            .first()[0]
        )
        watermarks = list(
            filter(None, [from_micros(cursor), read_watermark(warehouse)])
        )
        run.finish(
            *([build_watermark_change(spark, max(watermarks))] if watermarks else [])
        )
    return run.counts


def _assign_batch_numbers(warehouse: Warehouse, batch_size: int) -> DataFrame:
    """Return the key and ``batch_number`` of each pending row, continuing from the last logged batch."""
    watermark = read_watermark(warehouse)
    progress = warehouse["load_progress"].sort(F.desc("batch_number"))
    checkpoint = progress.selectExpr(
        "batch_number", "unix_micros(last_loaded_at)", "last_recipe_id"
    ).first()
    if checkpoint is None:
        return cleaning.assign_load_batches(
            warehouse.bronze_after(watermark), batch_size
        )
    offset = checkpoint[0]
    loaded_at = from_micros(checkpoint[1])
    recipe_id = checkpoint[2]
    pending = warehouse.bronze_after(
        max(filter(None, [watermark, loaded_at - timedelta(microseconds=1)]))
    )
    pending = pending.filter(
        (F.col("loaded_at") > loaded_at) | (F.col("recipe_id") > recipe_id)
    )
    return cleaning.assign_load_batches(pending, batch_size).withColumn(
        "batch_number", F.col("batch_number") + offset
    )


def _merge_step(
    warehouse: Warehouse, step_keys: DataFrame, settings: CleaningSettings
) -> None:
    lower, upper = step_keys.selectExpr(
        "unix_micros(min(loaded_at)) - 1", "unix_micros(max(loaded_at))"
    ).first()
    bronze = warehouse.bronze_after(from_micros(lower)).filter(
        F.col("loaded_at") <= from_micros(upper)
    )
    with staging(warehouse.spark) as stage:
        step_rows = stage(
            cleaning.distinct_loads(bronze.join(step_keys, list(LOAD_KEY)))
        )
        latest = last_per_key(
            step_rows.filter(is_valid()), ["batch_number", "recipe_id"], ["loaded_at"]
        )
        versions = stage(
            latest.select("batch_number", *cleaning.silver_columns(settings))
        )
        recipes = stage(last_per_key(versions, ["recipe_id"], ["batch_number"]))
        progress_change = Append(
            "load_progress", _build_batch_log(warehouse, step_rows, versions)
        )
        silver.merge_recipes(
            warehouse,
            recipes,
            silver.build_quarantine_change(warehouse, step_rows),
            progress_change,
        )
    warehouse.publish()


def _build_batch_log(
    warehouse: Warehouse, step_rows: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute batch metrics from a step's rows and per-batch recipe versions, as if each batch ran separately."""
    cursor = F.max(F.struct("loaded_at", "recipe_id"))
    batch_stats = step_rows.groupBy("batch_number").agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_valid()).alias("rows_skipped"),
        *(cursor[column].alias(f"last_{column}") for column in LOAD_KEY),
    )
    stored_ids = warehouse.look_up(
        "silver_recipes", versions.select("recipe_id")
    ).select("recipe_id")
    is_update = F.col("stored") | (
        F.col("batch_number")
        > F.min("batch_number").over(Window.partitionBy("recipe_id"))
    )
    merge_stats = (
        with_membership_flag(versions, stored_ids, "stored")
        .withColumn("known", is_update)
        .groupBy("batch_number")
        .agg(
            F.count_if(~F.col("known")).alias("recipes_inserted"),
            F.count_if("known").alias("recipes_updated"),
            F.sum(F.array_size("diets")).alias("diet_links"),
            F.sum(F.array_size("ingredients")).alias("ingredient_links"),
        )
    )
    cuisine_tags = versions.select(
        "batch_number", F.explode("cuisines").alias(CUISINE.name_column)
    )
    matched_tags = cuisine_tags.join(warehouse[CUISINE.table], CUISINE.name_column)
    cuisine_stats = matched_tags.groupBy("batch_number").agg(
        F.count("*").alias("cuisine_links")
    )
    return (
        batch_stats.join(merge_stats, "batch_number", "left")
        .join(cuisine_stats, "batch_number", "left")
        .fillna(0)
    )
