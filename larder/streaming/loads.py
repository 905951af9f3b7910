"""Streaming loads into bronze and silver. State is held in the tables themselves, so it never expires."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs import ingest, silver
from larder.plans import cleaning, crawl
from larder.schemas import SILVER_TABLES
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.landing import damaged, filter_valid_responses
from larder.sources.scratch import staged
from larder.sources.warehouse import Warehouse
from larder.streaming.feed import FileStreamSource, cached


def stream_bronze(
    spark: SparkSession, responses: FileStreamSource, warehouse_folder: str
) -> None:
    """Append each new recipe to bronze when its first response arrives. Completed axes are not skipped."""

    def append_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        warehouse.create_missing("bronze_recipes")
        with staged(
            crawl.sightings(filter_valid_responses(batch), completed_axes=None)
        ) as occurrences:
            existing_ids, loaded_at = ingest.look_up_bronze(warehouse, occurrences)
            rejected_change = warehouse.append_absent("rejected_lines", damaged(batch))
            warehouse.publish(
                *ingest.build_bronze_changes(
                    warehouse, occurrences, existing_ids, loaded_at
                ),
                rejected_change
            )

    responses.run(
        "bronze",
        responses.lines(spark),
        Warehouse.create(spark, warehouse_folder),
        append_batch,
    )


def stream_silver(
    spark: SparkSession,
    bronze: FileStreamSource,
    warehouse_folder: str,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
) -> None:
    """Merge bronze files into silver regardless of arrival order, and quarantine invalid rows.

    No watermark is needed, so late rows are never missed. Each ``silver_recipes`` row records its source load
    time and is replaced only by a later load.
    """
    target = Warehouse.create(spark, warehouse_folder)
    columns = cleaning.silver_columns(silver.with_stored_rules(target, settings))
    target.create_missing(*SILVER_TABLES)
    silver.seed_cuisines(target, settings)
    target.publish()

    def merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        with cached(batch), staged(
            _filter_newer_than_stored(warehouse, batch).select(columns)
        ) as recipes:
            silver.merge_recipes(
                warehouse, recipes, silver.build_quarantine_change(warehouse, batch)
            )
        warehouse.publish()

    bronze.run("silver", bronze.bronze_rows(spark), target, merge_batch)


def _filter_newer_than_stored(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return each recipe's latest valid row in a micro-batch, unless silver already has that load or a later one."""
    existing_df = warehouse.look_up("silver_recipes", batch.select("recipe_id")).select(
        "recipe_id", "source_loaded_at"
    )
    candidates_df = cleaning.get_latest_valid_rows(batch).join(
        existing_df, "recipe_id", "left"
    )
    return candidates_df.filter(
        "source_loaded_at IS NULL OR loaded_at > source_loaded_at"
    )
