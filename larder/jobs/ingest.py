"""Landing to bronze: ingest search responses incrementally, so cost scales with new files rather than history.

The job publishes in two phases. The first adds the new recipes and logs their source files and pages. The second
updates the checkpoint and ledger for the affected crawl runs. If the job fails between phases, the next run has all
the state it needs to resume with correct counts.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import from_micros
from larder.jobs.marks import read_watermark
from larder.jobs.run_log import logged_stage, never_masking
from larder.operators.keyed import exclude_existing_keys
from larder.plans import crawl
from larder.schemas import ATTEMPT_KEY, AXIS_KEY
from larder.session import run_concurrently
from larder.sources.landing import (
    LandingZone,
    damaged,
    filter_valid_responses,
    landed_files,
    landed_lines,
    register_landing_zone,
)
from larder.sources.scratch import staged, staging
from larder.sources.warehouse import Append, Replace, Warehouse

_COUNTED_TABLES = (
    "bronze_recipes",
    "rejected_records",
    "rejected_lines",
    "page_attempts",
    "page_yields",
)


def ingest(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    landing_format: str = "json",
) -> Mapping[str, int]:
    """Append each new recipe in the landing folder to bronze exactly once, and checkpoint crawl progress.

    Responses for completed axes and records with existing IDs are skipped. Records without an ID go to
    ``rejected_records`` and malformed lines to ``rejected_lines``. Returns the number of rows added to each table.
    """
    warehouse = Warehouse.create(spark, warehouse_folder)
    landing = LandingZone(landing_folder, landing_format)
    with logged_stage(warehouse, "ingest") as run:
        try:
            run.counts = append_recipes(warehouse, landing)
            pending_runs = warehouse["unsettled_runs"]
            logs = (
                _read_rows_for_runs(warehouse, table, pending_runs)
                for table in ("page_attempts", "page_yields")
            )
            with staged(crawl.visit_summaries(*logs)) as visits:
                warehouse.start_empty("unsettled_runs")
                run.finish(
                    checkpoint_change(warehouse, visits),
                    build_ledger_change(warehouse, visits),
                    register_landing_zone(spark, landing),
                )
        except Exception as error:
            with never_masking(error):
                _mark_runs_failed(warehouse.reopen(), landing)
            raise
    return run.counts


def append_recipes(warehouse: Warehouse, landing: LandingZone) -> dict[str, int]:
    """Run the first ingest phase: publish new recipes, rejected rows, and the file and page logs."""
    is_initial_load = "page_attempts" not in warehouse
    with staging(warehouse.spark) as stage:
        files = stage(_find_pending_files(warehouse, landing))
        warehouse.create_missing(
            "bronze_recipes",
            "completed_axes",
            "page_attempts",
            "page_yields",
            "unsettled_runs",
        )
        # Safe to collect: Spark already keeps a file list of this size on the driver to plan the scan.
        paths = [row.path for row in files.collect()]
        if not paths:
            return dict.fromkeys(_COUNTED_TABLES, 0)
        lines = landed_lines(warehouse.spark.read, paths, landing.file_format)
        responses = filter_valid_responses(lines)
        attempts = warehouse["page_attempts"]
        if not is_initial_load:
            runs = stage(responses.select("batch_id").distinct())
            attempts, yields = (
                _read_rows_for_runs(warehouse, table, runs)
                for table in ("page_attempts", "page_yields")
            )
            responses = exclude_existing_keys(
                responses, _get_completed_attempts(attempts, yields), ATTEMPT_KEY
            )
        records = stage(crawl.sightings(responses, warehouse["completed_axes"]))
        stored_ids, loaded_at = look_up_bronze(warehouse, records)
        row_counts = warehouse.publish(
            *build_bronze_changes(warehouse, records, stored_ids, loaded_at),
            warehouse.append_absent("rejected_lines", damaged(lines)),
            Append(
                "page_attempts",
                exclude_existing_keys(
                    crawl.attempts_from_sightings(records), attempts, ATTEMPT_KEY
                ),
            ),
            Append("page_yields", crawl.page_yields(records, stored_ids)),
            Append("unsettled_runs", records.select("batch_id").distinct()),
            Append("landed_files", files.join(_skipped_axes(records), "file", "left")),
        )
    return {table: row_counts[table] for table in _COUNTED_TABLES}


def look_up_bronze(
    warehouse: Warehouse, records: DataFrame
) -> tuple[DataFrame, datetime]:
    """Return the stored recipe IDs needed to deduplicate ``records``, and the ``loaded_at`` for new rows."""
    stored, loaded_at = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.look_up("bronze_recipes", records.select("recipe_id")),
            lambda: next_load_time(warehouse),
        ],
    )
    return stored.select("recipe_id"), loaded_at


def next_load_time(warehouse: Warehouse) -> datetime:
    """Return the current time, advanced past all stored rows and the silver watermark if the clock is behind.

    Silver would otherwise miss the new rows. Only partitions from today onward can contain a later timestamp.
    """
    lower_bound = max(filter(None, [datetime.now(UTC), read_watermark(warehouse)]))
    max_loaded_at = from_micros(
        warehouse.bronze_after(lower_bound)
        .agg(F.unix_micros(F.max("loaded_at")))
        .first()[0]
    )
    return (max_loaded_at or lower_bound) + timedelta(microseconds=1)


def build_bronze_changes(
    warehouse: Warehouse, records: DataFrame, stored_ids: DataFrame, loaded_at: datetime
) -> list[Append]:
    """Build the changes that append new recipes to bronze and quarantine records without an ID."""
    recipes = crawl.new_recipes(records, stored_ids).withColumn(
        "loaded_at", F.lit(loaded_at)
    )
    quarantine_change = warehouse.append_absent(
        "rejected_records", crawl.records_without_id(records)
    )
    return [Append("bronze_recipes", recipes), quarantine_change]


def checkpoint_change(warehouse: Warehouse, visits: DataFrame) -> Append:
    """Build the change that checkpoints newly completed axes, so later runs skip them."""
    warehouse.create_missing("completed_axes")
    return Append(
        "completed_axes",
        crawl.newly_completed_axes(visits, warehouse["completed_axes"]),
    )


def build_ledger_change(warehouse: Warehouse, visits: DataFrame) -> Replace:
    """Build the change that closes the ledger entries for the crawl runs in ``visits``."""
    warehouse.create_missing("crawl_batches")
    return Replace(
        "crawl_batches", crawl.close_ledger_entries(visits, warehouse["crawl_batches"])
    )


def _find_pending_files(warehouse: Warehouse, landing: LandingZone) -> DataFrame:
    """Return files that are new, have changed size, or have skipped responses for an axis no longer checkpointed."""
    files = landed_files(warehouse.spark, landing.folder)
    if "landed_files" not in warehouse:
        return files
    processed = warehouse["landed_files"]
    skipped = crawl.flag_finished(
        processed.select("file", F.inline("skipped_axes")), warehouse["completed_axes"]
    )
    return exclude_existing_keys(
        files,
        exclude_existing_keys(processed, skipped.filter("NOT finished"), ["file"]),
        ["file", "size"],
    )


def _skipped_axes(records: DataFrame) -> DataFrame:
    skipped = records.filter("finished AND verdict = 'ok'")
    return skipped.groupBy("file").agg(
        F.collect_set(F.struct(*AXIS_KEY)).alias("skipped_axes")
    )


def _read_rows_for_runs(warehouse: Warehouse, table: str, runs: DataFrame) -> DataFrame:
    return warehouse.look_up(table, runs).join(runs, "batch_id", "left_semi")


def _get_completed_attempts(attempts: DataFrame, yields: DataFrame) -> DataFrame:
    """Return the keys of fully processed attempts, excluding successful responses skipped for a completed axis."""
    return (
        attempts.filter("verdict IS DISTINCT FROM 'ok'")
        .select(*ATTEMPT_KEY)
        .union(yields.select(*ATTEMPT_KEY))
    )


def _mark_runs_failed(warehouse: Warehouse, landing: LandingZone) -> None:
    """Mark the open ledger entries of landed runs as failed, recording the number of rows written so far."""
    warehouse.create_missing("page_yields")
    row_counts = (
        warehouse["page_yields"]
        .groupBy("batch_id")
        .agg(F.sum("new_written").alias("rows_written"))
    )
    runs = (
        filter_valid_responses(landed_lines(warehouse.spark.read, *landing))
        .groupBy("batch_id")
        .agg(
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            F.lit("ingest_error").alias("stop_reason"),
            F.lit(False).alias("completed"),
        )
    )
    warehouse.publish(
        build_ledger_change(
            warehouse, runs.join(row_counts, "batch_id", "left").fillna(0)
        )
    )
