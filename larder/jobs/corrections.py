"""Jobs that correct previously ingested data: stale ledger entries, edited recipes and bad crawl runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import recipes
from larder.functions.binding import explode_non_null
from larder.functions.text import empty_to_null
from larder.functions.times import utc_day
from larder.jobs import silver
from larder.jobs.ingest import next_load_time
from larder.jobs.run_log import logged_stage
from larder.operators.keyed import exclude_existing_keys, last_per_key
from larder.plans import cleaning, crawl
from larder.schemas import ATTEMPT_KEY, LOAD_KEY, RECORD_KEY
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.landing import read_landed_responses, read_responses
from larder.sources.scratch import staging
from larder.sources.warehouse import (
    Append,
    Replace,
    Warehouse,
    load_date,
    repartition_by_day,
)
from larder.vocabulary import NUTRIENT_COLUMNS


def repair_ledger(warehouse: Warehouse) -> None:
    """Reconcile every ledger entry against all landed responses and bronze, without modifying either source.

    Ingest closes an entry only once, so it goes stale if the crawl run is retried or spans two ingests. Only responses
    that have not been logged by an ingest are parsed.
    """
    with logged_stage(warehouse, "repair_ledger") as run, staging(
        warehouse.spark
    ) as stage:
        snapshot = warehouse.reopen()
        snapshot.create_missing("page_attempts", "page_yields", "crawl_batches")
        attempts = snapshot["page_attempts"]
        if "api_responses" in snapshot or "last_landing" in snapshot:
            unlogged_responses = exclude_existing_keys(
                read_responses(snapshot), attempts, ATTEMPT_KEY
            )
            attempts = stage(attempts.unionByName(crawl.attempts(unlogged_responses)))
        visits = crawl.visit_summaries(attempts, snapshot["page_yields"])
        run.finish(
            Replace(
                "crawl_batches",
                crawl.reconcile_ledger(
                    visits, snapshot["bronze_recipes"], snapshot["crawl_batches"]
                ),
            )
        )


def apply_edits(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    landing_format: str = "json",
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
) -> Mapping[str, int]:
    """Append a new bronze version of each stored recipe that has changed at the source since it was last loaded.

    The latest source and bronze records are compared after cleaning, so tag order and JSON formatting are ignored.
    ``applied_edits`` records which fields changed. The next silver load picks up the new versions.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    fields = _comparison_columns(silver.with_stored_rules(warehouse, settings))
    content = F.struct(*(column.alias(name) for name, column in fields.items()))
    with logged_stage(warehouse, "apply_edits") as run, staging(spark) as stage:
        records = crawl.sightings(
            read_landed_responses(spark, landing_folder, landing_format),
            completed_axes=None,
        )
        incoming = stage(
            last_per_key(
                records.filter("recipe_id IS NOT NULL"),
                ["recipe_id"],
                ["fetched_at", *RECORD_KEY],
            )
        )
        versions = warehouse.look_up("bronze_recipes", incoming.select("recipe_id"))
        stored = last_per_key(versions, ["recipe_id"], ["loaded_at"])
        joined = incoming.join(
            stored.select(*LOAD_KEY, content.alias("old")), "recipe_id"
        ).filter("fetched_at > loaded_at")
        changed_fields = (
            F.when(F.expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
            for name in fields
        )
        edited = stage(
            joined.withColumn("new", explode_non_null(content))
            .withColumn(
                "changed_parts",
                explode_non_null(empty_to_null(F.concat_ws(", ", *changed_fields))),
            )
            .withColumn("loaded_at", F.lit(next_load_time(warehouse)))
            .withColumnsRenamed(
                {"cuisine": "cuisine_filter", "fetched_at": "extracted_at"}
            )
            .drop("old", "new")
        )
        run.counts = warehouse.write(
            Append("bronze_recipes", edited), Append("applied_edits", edited)
        )
        run.finish()
    return run.counts


def roll_back_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
) -> Mapping[str, int]:
    """Move the bronze rows for each ``batch_id`` in ``runs`` to ``withdrawn_loads`` and revert them in silver.

    An affected silver recipe reverts to its latest remaining valid row, or is deleted along with its links if there
    is none. Other recipes, existing dimension rows and the watermark are unchanged. All changes are published
    atomically, so a failed rollback has no effect. Only the affected load date partitions are rewritten.
    """
    with logged_stage(warehouse, "roll_back") as run, staging(warehouse.spark) as stage:
        runs = stage(runs.select("batch_id").distinct())
        withdrawn = stage(
            cleaning.distinct_loads(
                warehouse["bronze_recipes"].join(runs, "batch_id", "left_semi")
            )
        )
        load_dates = {
            str(row[0])
            for row in withdrawn.select(utc_day("loaded_at")).distinct().collect()
        }
        if not load_dates:
            return {"rows_withdrawn": 0, "recipes_affected": 0}
        folders = [
            folder
            for folder in warehouse.folders("bronze_recipes")
            if load_date(folder) in {None, *load_dates}
        ]
        remaining = warehouse.read("bronze_recipes", folders).join(
            runs, "batch_id", "left_anti"
        )
        row_counts = warehouse.write(
            Replace("bronze_recipes", repartition_by_day(remaining), only=folders),
            Append("withdrawn_loads", withdrawn),
        )

        source_keys = warehouse["silver_recipes"].selectExpr(
            "recipe_id", "source_loaded_at AS loaded_at"
        )
        affected_ids = stage(
            source_keys.join(withdrawn, list(LOAD_KEY), "left_semi").select("recipe_id")
        )
        versions = warehouse.look_up("bronze_recipes", affected_ids).join(
            affected_ids, "recipe_id", "left_semi"
        )
        columns = cleaning.silver_columns(silver.with_stored_rules(warehouse, settings))
        latest = cleaning.get_latest_valid_rows(
            versions, partitions=warehouse.bronze_partitions()
        )
        silver.merge_recipes(
            warehouse, stage(latest.select(columns)), replaced=affected_ids
        )
        run.counts = {
            "rows_withdrawn": row_counts["withdrawn_loads"],
            "recipes_affected": affected_ids.count(),
        }
        run.finish()
    return run.counts


def _comparison_columns(settings: CleaningSettings) -> dict[str, Column]:
    return {
        "title": F.col("title"),
        "nutrients": F.struct(*NUTRIENT_COLUMNS),
        "cuisines": F.sort_array(recipes.cuisine_tags()),
        "diets": F.sort_array(recipes.diet_tags()),
        "instructions": recipes.instructions_text(recipes.instruction_steps()),
        "ingredients": F.coalesce(recipes.clean_ingredients(settings), F.array()),
    }
