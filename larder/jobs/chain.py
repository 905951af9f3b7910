"""Run the three pipeline stages in sequence, as a scheduler would."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from larder.jobs.gold import refresh_gold
from larder.jobs.ingest import ingest
from larder.jobs.silver import load_silver
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings


def run_pipeline(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    landing_format: str = "json",
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
) -> dict[str, Mapping[str, int]]:
    """Run ingest, the silver load and the gold refresh, and return the counts for each stage.

    Stages share data only through published tables, so each can be rerun independently. A failure stops the pipeline.
    """
    return {
        "ingest": ingest(spark, landing_folder, warehouse_folder, landing_format),
        "silver": load_silver(spark, warehouse_folder, settings),
        "gold": refresh_gold(spark, warehouse_folder),
    }
