"""Dry runs of the jobs that write bronze, using responses from a snapshot or the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.times import utc_day
from larder.jobs import compaction, corrections, ingest
from larder.plans import crawl
from larder.schemas import LOAD_KEY, RECORD_KEY
from larder.sources.landing import get_landing_zone, read_responses
from larder.sources.scratch import materialize
from larder.sources.warehouse import Warehouse

LINEAGE_COLUMNS = ("title", "cuisine_filter", "batch_id", "extracted_at")


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that ingestion appends to bronze: one flattened row per new recipe, with its lineage.

    Records are deduplicated by id, keeping the first in crawl order. The run also populates the quarantine table,
    the page log, the checkpoint and the ledger.
    """
    before = Warehouse(spark, folder).trial()
    landing = get_landing_zone(before)
    ingest.ingest(spark, landing.folder, before.folder, landing.file_format)
    return before.reopen().appended_since(before, "bronze_recipes").drop("loaded_at")


def quarantine_records_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that ingestion quarantines for a missing id, with the page and position of each."""
    warehouse = Warehouse(spark, folder).trial()
    ingest.append_recipes(warehouse, get_landing_zone(warehouse))
    warehouse.create_missing("rejected_records")
    return warehouse["rejected_records"].select(
        *RECORD_KEY, "fetched_at", "title", "cuisines", "diets"
    )


def checkpoint_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the checkpoint after ingestion: existing axes, plus newly completed ones with their new recipe counts."""
    warehouse = Warehouse(spark, folder).trial()
    warehouse.publish(ingest.checkpoint_change(warehouse, _build_visits(warehouse)))
    return warehouse["completed_axes"]


def close_batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after ingestion, with the end time, status and new recipe count of every landed crawl run.

    A run is ``quota_stopped`` if any visit hit the quota, an API error or the retry limit, ``failed`` if a visit
    is incomplete for another reason, and ``success`` otherwise. Entries that are already closed are unchanged.
    """
    warehouse = Warehouse(spark, folder).trial()
    warehouse.publish(ingest.build_ledger_change(warehouse, _build_visits(warehouse)))
    return warehouse["crawl_batches"]


def apply_upstream_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new bronze versions of recipes edited upstream, each with its ``changed_parts``."""
    before = Warehouse(spark, folder).trial()
    landing = get_landing_zone(before)
    corrections.apply_edits(spark, landing.folder, before.folder, landing.file_format)
    versions, edits = (
        before.reopen().appended_since(before, table)
        for table in ("bronze_recipes", "applied_edits")
    )
    return versions.join(edits, list(LOAD_KEY)).drop("loaded_at")


def compact_bronze(
    spark: SparkSession,
    folder: str,
    *,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Return bronze after compaction and deduplication, with each row's ``load_date`` partition value."""
    warehouse = Warehouse(spark, folder).trial()
    compaction.compact_bronze(spark, warehouse.folder, target_file_bytes)
    return warehouse.reopen()["bronze_recipes"].withColumn(
        "load_date", utc_day("loaded_at").cast("string")
    )


def _build_visits(warehouse: Warehouse) -> DataFrame:
    """Build the visit summaries that ingestion would log. Only ids are parsed, since no recipes are written."""
    parsed_records = materialize(
        crawl.sightings(
            read_responses(warehouse), warehouse["completed_axes"], ids_only=True
        )
    )
    return crawl.visit_summaries(
        crawl.attempts_from_sightings(parsed_records),
        crawl.page_yields(parsed_records, warehouse["bronze_recipes"]),
    )
