"""A folder of plain Parquet tables, each with one ``load=<number>`` partition per write.

A load's seven tables must change atomically for readers. A job therefore writes its data first, then commits by
swapping a small pointer file that lists the active partitions. A job that fails before the swap has no visible
effect. Only one writer at a time is supported.

A folder without a pointer file is a snapshot, whose tables are its ``<name>.parquet`` entries.
"""

import json
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import utc_day
from larder.operators.keyed import (
    RowFilter,
    exclude_existing_keys,
    keep_all,
    build_key_filter,
)
from larder.operators.versions import get_current_rows
from larder.schemas import LOAD_KEY, TABLES
from larder.session import run_concurrently, task_count
from larder.sources.files import HadoopFileSystem
from larder.sources.literals import literal_table
from larder.sources.scratch import scratch_path

_POINTER_FILE = "_published.json"
# By default, Spark broadcasts the keys of loads whose files are no larger than this.
_SMALL_LOADS_BYTES = 10 << 20
# Rows are 10 to 25 times larger in task memory than on disk.
_STORED_BYTES_PER_TASK = 16 << 20
# Spark cannot split a shuffle block. Without salting, an input split covering a single day would become one block.
_BUCKETS_PER_DAY = 8


@dataclass(frozen=True)
class Append:
    """Append a load to a table. If the table has a ``version_key``, the rows are upserted on that key."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a whole table, or just the folders listed in ``only``."""

    table: str
    rows: DataFrame
    only: Sequence[str] | None = None


Change = Append | Replace


def load_date(folder: str) -> str | None:
    """Parse the UTC load date from a partition path, or return None if it is not a date partition."""
    match = re.search(r"/load_date=([\d-]+)\Z", folder)
    return match and match[1]


def repartition_by_day(bronze_df: DataFrame) -> DataFrame:
    """Rebalance scanned bronze rows for a rewrite, into evenly sized partitions that each cover few days.

    Each write task sorts its rows by day, and the rows of a single input split can take gigabytes.
    """
    keys = {
        "load_date": utc_day("loaded_at"),
        "share": F.pmod(F.xxhash64(*LOAD_KEY), F.lit(_BUCKETS_PER_DAY)),
    }
    return bronze_df.withColumns(keys).hint("rebalance", *keys).drop(*keys)


class Warehouse:
    """A consistent view of the tables in a folder, including this instance's unpublished writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, folder)
        if not self._files.exists():
            raise FileNotFoundError(f"No warehouse at {folder}")
        self.folder = self._files.folder
        self._published = self._read_pointer()
        self._tables = dict(self._published)

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> Self:
        """Open a warehouse, creating its folder if it does not exist."""
        HadoopFileSystem(spark, folder).make_folder()
        return cls(spark, folder)

    def reopen(self) -> Self:
        """Return a new view of the latest published state."""
        return type(self)(self.spark, self.folder)

    def trial(self) -> Self:
        """Create a temporary shallow clone in scratch storage that initially references this view's folders."""
        clone = self.create(self.spark, scratch_path(self.spark, "warehouse"))
        clone._tables = {name: self.folders(name) for name in self._tables}
        clone.publish()
        return clone

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.read(name, self.folders(name))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        if name not in self:
            raise KeyError(f"{self.folder} has no table {name}")
        return [self._files.locate(path) for path in self._tables[name]]

    def read(
        self,
        name: str,
        folders: Sequence[str],
        row_filter: RowFilter = keep_all,
        min_partitions: int = 1,
    ) -> DataFrame:
        """Read the given folders of a table, applying ``row_filter`` before the join that drops superseded rows.

        If the loads are too large to broadcast, that join uses at least ``min_partitions`` partitions.
        """
        table = TABLES[name]

        def scan(paths: Sequence[str]) -> DataFrame:
            return row_filter(self.spark.read.schema(table.stored_ddl).parquet(*paths))

        if not folders:
            return literal_table(self.spark, [], table.ddl)
        if table.version_key and len(folders) > 1:
            required_partitions = self._partitions(folders)
            num_partitions = required_partitions and max(
                required_partitions, min_partitions
            )
            current_df = get_current_rows(
                scan(folders[:1]), scan(folders[1:]), table.version_key, num_partitions
            )
            return current_df.selectExpr(*table.columns)
        # Partition paths do not distinguish empty strings from nulls.
        df = (
            scan(folders).fillna("", list(table.partition_by))
            if table.partition_by
            else scan(folders)
        )
        return (df.filter("removed IS NULL") if table.version_key else df).selectExpr(
            *table.columns
        )

    def read_together(self, *names: str) -> dict[str, DataFrame]:
        """Read tables by name for a join of all their rows on ``version_key``. Unversioned tables are read as usual.

        Each join task holds a partition of every table, so large tables are co-partitioned by their combined size.
        """
        keys = {
            name: TABLES[name].version_key for name in names if TABLES[name].version_key
        }
        num_tasks = self._tasks_to_hold(
            sum(self._size(self.folders(name)) for name in keys)
        )

        def read_repartitioned(name: str) -> DataFrame:
            return self.read(
                name, self.folders(name), min_partitions=num_tasks
            ).repartition(num_tasks, *keys[name])

        return {
            name: read_repartitioned(name) if num_tasks and name in keys else self[name]
            for name in names
        }

    def look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table, prefiltered with ``build_key_filter`` for a join with the given keys."""
        return self.read(name, self.folders(name), build_key_filter(keys_df))

    def bronze_after(self, watermark: datetime | None) -> DataFrame:
        """Read bronze rows loaded strictly after the watermark, if any. Earlier days are pruned before file listing."""
        df = self.read("bronze_recipes", self._bronze_folders(watermark))
        return df if watermark is None else df.filter(F.col("loaded_at") > watermark)

    def bronze_partitions(self, watermark: datetime | None = None) -> int | None:
        """Return the partition count needed for the rows of ``bronze_after``, or None if the data is small."""
        return self._tasks_to_hold(self._size(self._bronze_folders(watermark)))

    def appended_since(self, previous: Self, name: str) -> DataFrame:
        """Return the rows written to a table since a previous view of the same warehouse."""
        previous_folders = set(previous.folders(name) if name in previous else ())
        return self.read(
            name,
            [folder for folder in self.folders(name) if folder not in previous_folders],
        )

    def unused_folders(self) -> list[str]:
        """List the load folders this view does not reference. They are not deleted, as older readers may use them."""
        referenced_paths = {
            path.partition("/load_date=")[0]
            for paths in self._tables.values()
            for path in paths
        }
        tables = [name for name in self._files.names() if name in TABLES]
        load_paths = (
            f"{name}/{load}" for name in tables for load in self._files.names(name)
        )
        return [
            self._files.locate(path)
            for path in load_paths
            if path not in referenced_paths
        ]

    def append_absent(self, name: str, df: DataFrame) -> Append:
        """Build an idempotent ``Append`` of the rows whose key is not already in the table."""
        return Append(
            name,
            (
                exclude_existing_keys(df, self[name], TABLES[name].key)
                if name in self
                else df
            ),
        )

    def create_missing(self, *names: str) -> None:
        """Create each named table as an empty table if it does not exist."""
        for name in names:
            self._tables.setdefault(name, [])

    def start_empty(self, *names: str) -> None:
        """Create or truncate the named tables. Existing files are retained for older readers."""
        self._tables.update({name: [] for name in names})

    def register_views(self, *names: str) -> None:
        """Register the named tables, or all tables by default, as temporary views for ``spark.sql``."""
        for name in names or self._tables:
            self[name].createOrReplaceTempView(name)

    def write(self, *changes: Change) -> dict[str, int]:
        """Write changes to different tables concurrently and return row counts. Only this view sees the changes."""
        results = run_concurrently(
            self.spark, [partial(self._write_load, change) for change in changes]
        )
        row_counts = Counter()
        for change, (paths, row_count) in zip(changes, results, strict=True):
            active = self._tables.get(change.table, [])
            if isinstance(change, Replace):
                active = (
                    []
                    if change.only is None
                    else [p for p in active if self._files.locate(p) not in change.only]
                )
            self._tables[change.table] = [*active, *paths]
            row_counts[change.table] += row_count
        return dict(row_counts)

    def publish(self, *changes: Change) -> dict[str, int]:
        """Write any additional changes, then atomically commit all pending writes."""
        row_counts = self.write(*changes)
        if self._tables != self._published:
            if self._read_pointer() != self._published:
                raise RuntimeError(
                    f"Another job has written to {self.folder}, which allows one writer at a time"
                )
            self._files.switch_text(_POINTER_FILE, json.dumps(self._tables, indent=1))
            self._published = dict(self._tables)
        return row_counts

    def _bronze_folders(self, watermark: datetime | None) -> list[str]:
        if watermark is None:
            return self.folders("bronze_recipes")
        first_day = watermark.astimezone(UTC).date().isoformat()
        return [
            folder
            for folder in self.folders("bronze_recipes")
            if (load_date(folder) or first_day) >= first_day
        ]

    def _partitions(self, folders: Sequence[str]) -> int | None:
        """Return the partition count for resolving current rows, or None if the loads after the first are small.

        Spark would size partitions by shuffle bytes, and link rows compress so well that one task would get millions.
        """
        delta_bytes = self._size(folders[1:])
        return (
            None
            if delta_bytes <= _SMALL_LOADS_BYTES
            else self._tasks_to_hold(self._size(folders[:1]) + delta_bytes)
        )

    def _tasks_to_hold(self, stored_bytes: int) -> int | None:
        if stored_bytes <= _SMALL_LOADS_BYTES:
            return None
        return max(task_count(self.spark), -(-stored_bytes // _STORED_BYTES_PER_TASK))

    def _size(self, folders: Sequence[str]) -> int:
        return sum(HadoopFileSystem(self.spark, folder).size() for folder in folders)

    def _read_pointer(self) -> dict[str, list[str]]:
        if self._files.exists(_POINTER_FILE):
            return json.loads(self._files.read_text(_POINTER_FILE))
        entries = self._files.names()
        return {
            name: [f"{name}.parquet"] for name in TABLES if f"{name}.parquet" in entries
        }

    def _write_load(self, change: Change) -> tuple[list[str], int]:
        """Write the next load partition, skipping any left by failed jobs, and return its folders and row count."""
        name = change.table
        table = TABLES[change.table]
        observation = Observation()
        last = max(
            (
                int(n)
                for path in self._tables.get(name, [])
                for n in re.findall(r"/load=(\d+)", path)
            ),
            default=0,
        )
        load_number = next(
            n for n in count(last + 1) if not self._files.exists(f"{name}/load={n}")
        )
        path = f"{name}/load={load_number}"
        removed = "removed" if "removed" in change.rows.columns else "boolean(NULL)"

        columns = [
            f"CAST({column} AS {data_type})"
            for column, data_type in table.columns.items()
        ]
        if table.version_key:
            columns += [f"{load_number}L AS load_number", f"{removed} AS removed"]
        df = change.rows.selectExpr(*columns)
        active_count = (
            F.count_if(F.isnull("removed")) if table.version_key else F.count("*")
        )
        df = df.observe(
            observation, F.count("*").alias("all"), active_count.alias("kept")
        )
        if table.by_load_date:
            dated_df = df.withColumn("load_date", utc_day("loaded_at"))
            dated_df.write.parquet(self._files.locate(path), partitionBy="load_date")
            return [
                f"{path}/{day}" for day in self._files.names(path)
            ], observation.get["kept"]
        df.write.parquet(
            self._files.locate(path), partitionBy=list(table.partition_by) or None
        )
        return (
            [path] if observation.get["all"] or isinstance(change, Replace) else []
        ), observation.get["kept"]
