"""Compact incrementally loaded tables to reduce the number of files that readers open."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import utc_day
from larder.jobs.run_log import logged_stage
from larder.plans.cleaning import distinct_loads
from larder.schemas import LOAD_KEY, TABLES
from larder.session import session_setting
from larder.sources.files import HadoopFileSystem
from larder.sources.literals import literal_table
from larder.sources.warehouse import Replace, Warehouse, load_date

TARGET_FILE_BYTES = 256 << 20


def compact_tables(warehouse: Warehouse, *table_names: str) -> Mapping[str, int]:
    """Rewrite each table's current rows as a single load. Defaults to all tables with multiple loads, except bronze."""
    fragmented = (
        name
        for name in TABLES
        if name in warehouse and len(warehouse.folders(name)) > 1
    )
    table_names = table_names or [
        name for name in fragmented if not TABLES[name].by_load_date
    ]
    return warehouse.publish(
        *(Replace(name, warehouse[name].hint("rebalance")) for name in table_names)
    )


def compact_bronze(
    spark: SparkSession,
    warehouse_folder: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Mapping[str, int]:
    """Deduplicate bronze and rewrite it as one folder per UTC load date, in files of about the target size.

    No other rows are dropped or changed. Partitions with no new rows since the last compaction are skipped.
    Nothing is published unless every distinct load key was written. Returns the number of rows read and written.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    with logged_stage(warehouse, "compact_bronze") as run:
        snapshot = warehouse.reopen()
        folders = _folders_to_compact(warehouse)
        rows = warehouse.read("bronze_recipes", folders)
        total_bytes = sum(HadoopFileSystem(spark, folder).size() for folder in folders)
        repartitioned = _repartition_by_output_file(
            distinct_loads(rows), _files_per_day(rows, total_bytes, target_file_bytes)
        )
        # Allowing a second concurrent writer lets Spark write each task's rows without sorting by partition first.
        with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            row_counts = warehouse.write(
                Replace("bronze_recipes", repartitioned, only=folders)
            )
        rewritten = warehouse.appended_since(snapshot, "bronze_recipes")
        if not rows.join(rewritten, list(LOAD_KEY), "left_anti").isEmpty():
            raise RuntimeError("Compaction would lose bronze rows")
        run.counts = {
            "rows_read": rows.count(),
            "rows_written": row_counts["bronze_recipes"],
        }
        compacted = [(folder,) for folder in warehouse.folders("bronze_recipes")]
        run.finish(
            Replace(
                "compacted_folders",
                literal_table(spark, compacted, TABLES["compacted_folders"].ddl),
            )
        )
    return run.counts


def _files_per_day(
    rows: DataFrame, total_bytes: int, target_file_bytes: int
) -> dict[int, int]:
    """Estimate the number of output files for each load date from its share of the rows."""
    rows_per_day = dict(rows.groupBy(_load_day()).count().collect())
    total_rows = sum(rows_per_day.values())
    return {
        day: -(-total_bytes * count // (total_rows * target_file_bytes))
        for day, count in rows_per_day.items()
    }


def _repartition_by_output_file(
    rows: DataFrame, files_per_day: Mapping[int, int]
) -> DataFrame:
    """Repartition into one partition per output file, so each task writes a single load date."""
    *offsets, total_files = accumulate(files_per_day.values(), initial=0)
    file_ranges = list(zip(files_per_day, files_per_day.values(), offsets, strict=True))
    day_lookup = literal_table(
        rows.sparkSession, file_ranges, "day int, files int, first_file int"
    )
    partition_id = F.col("first_file") + F.pmod(
        F.xxhash64(*LOAD_KEY), F.col("files")
    ).cast("int")
    joined = rows.join(F.broadcast(day_lookup), _load_day().eqNullSafe(F.col("day")))
    return joined.repartitionById(max(total_files, 1), partition_id).select(
        rows.columns
    )


def _load_day() -> Column:
    return F.unix_date(utc_day("loaded_at"))


def _folders_to_compact(warehouse: Warehouse) -> list[str]:
    """Return all folders for load dates with new rows. An unpartitioned folder may contain any date."""
    warehouse.create_missing("compacted_folders")
    folders = warehouse.folders("bronze_recipes")
    compacted = warehouse["compacted_folders"].collect()
    changed_dates = set(
        map(load_date, set(folders) - {row.folder for row in compacted})
    )
    return [
        folder
        for folder in folders
        if None in changed_dates or load_date(folder) in changed_dates
    ]
