"""Test helpers for building small snapshots and comparing tables."""

import inspect
import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from threading import Event, Thread
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.catalog import catalog
from larder.equivalent_sql import get_equivalent_sql
from larder.schemas import SILVER_TABLES, TABLES
from larder.sources.warehouse import Warehouse

SNAPSHOT_TABLES = (
    "api_responses",
    "bronze_recipes",
    "completed_axes",
    "crawl_batches",
    "name_rules",
    *SILVER_TABLES,
)
JSON_COLUMNS = ("instructions_raw", "extended_ingredients")
# Spark aborts a stage after four consecutive failed attempts.
LOSSES = 3


def day(offset: float) -> datetime:
    """That many days after silver's mark in the sample snapshots."""
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(days=offset)


def run_query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a catalog query, passing the sample watermark if the query accepts one."""
    query_fn = catalog()[name]
    accepts_watermark = "assumed_mark" in inspect.signature(query_fn).parameters
    return (
        query_fn(spark, folder, assumed_mark=day(0))
        if accepts_watermark
        else query_fn(spark, folder)
    )


def write_landing_file(folder: Path, file_name: str, *lines: dict | str) -> str:
    """Write API responses or raw lines to a JSON Lines file in a landing folder."""
    folder.mkdir(exist_ok=True)
    serialized_lines = (
        json.dumps(line, default=str) if isinstance(line, dict) else line
        for line in lines
    )
    (folder / file_name).write_text("\n".join(serialized_lines))
    return str(folder)


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write rows to a single Parquet file. Each row is a dict or a tuple of values for the leading columns."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name].ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_records = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_cols and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_records, schema), path)


def write_snapshot(folder: Path, **tables: list) -> str:
    """Write a snapshot. Tables default to empty, and tables passed as None are skipped."""
    for name in SNAPSHOT_TABLES:
        if (rows := tables.get(name, [])) is not None:
            write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def load(
    recipe_id: int, loaded_at: datetime = day(1), *, items=(), steps=(), **overrides
) -> dict:
    """Build a bronze row. Each item is a raw ingredient name or a dict of ingredient fields."""
    ingredients = [
        {"id": 1, "nameClean": item} if isinstance(item, str) else item
        for item in items
    ]
    return {
        "recipe_id": recipe_id,
        "loaded_at": loaded_at,
        "title": f"Recipe {recipe_id}",
        "batch_id": 1,
        "extended_ingredients": json.dumps(ingredients),
        "instructions_raw": json.dumps([{"steps": [{"step": step} for step in steps]}]),
        **overrides,
    }


def response(
    axis_seq: int, results=(), *, page_offset: int = 0, attempt: int = 1, **overrides
) -> dict:
    """Build a landing zone API response. Each result is a recipe ID or a full document."""
    documents = [
        {"id": r, "title": f"Recipe {r}"} if isinstance(r, int) else r for r in results
    ]
    return {
        "batch_id": 1,
        "axis_seq": axis_seq,
        "page_offset": page_offset,
        "attempt": attempt,
        "cuisine": f"Cuisine {axis_seq}",
        "http_status": 200,
        "fetched_at": day(100) + timedelta(minutes=page_offset + attempt),
        "body": json.dumps({"results": documents}),
        **overrides,
    }


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    for name in SNAPSHOT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def query(folder: str, statement: str, **steps: str) -> list[tuple]:
    """Run a DuckDB query on a snapshot and return its rows. Each keyword maps a view name to a stored SQL query."""
    connection = duck(folder)
    for view_name, query_name in steps.items():
        connection.sql(get_equivalent_sql(query_name)).create_view(view_name)
    return connection.sql(statement).fetchall()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Timestamps keep their time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    table = table.select(columns or table.column_names)
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    # Sort by floating-point columns last so that rounding differences do not change the row order.
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    table = table.sort_by(sort_keys) if sort_keys else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def snapshot_tables(
    warehouse: Warehouse, tables: Iterable[str], *ignored_cols: str
) -> dict[str, list[str]]:
    """Return each table's rows without the ignored columns, as strings so that NaN values compare equal."""
    return {
        name: list(map(repr, rows(warehouse[name].drop(*ignored_cols))))
        for name in tables
    }


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order, small floating-point differences and JSON formatting."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for got, wanted in zip(rows(actual), rows(expected), strict=True):
        if got != wanted:
            assert all(
                map(_values_equal, actual.column_names, got, wanted)
            ), f"{got} != {wanted}"


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by invalidating all shuffle output up to `LOSSES` times, one second apart."""
    scheduler = spark._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    stop_event = Event()

    def simulate_executor_loss():
        for _ in range(LOSSES):
            if not stop_event.wait(1):
                scheduler.workerRemoved("worker", host, "made to fail")

    thread = Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def physical_plan(table: DataFrame) -> str:
    """Return the physical plan that Spark would start executing, as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


def sorts_a_scan(plan: str) -> bool:
    """Return whether the plan sorts the output of a file scan with no exchange in between."""
    return bool(re.search(r"Sort \[(?:(?!Exchange).)*FileScan", plan, re.DOTALL))


@contextmanager
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Capture the output path and physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append((path, physical_plan(writer._df)))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def _values_equal(column: str, got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted or (
        column in JSON_COLUMNS and json.loads(got) == json.loads(wanted)
    )
