"""I/O for the landing zone, where a crawler writes one row per request attempt as JSON lines or Parquet."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from larder.schemas import ATTEMPT_KEY, TABLES
from larder.sources.files import HadoopFileSystem
from larder.sources.literals import literal_table
from larder.sources.warehouse import Replace, Warehouse

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "torn_line",
}

# Keep microsecond timestamp precision. Compressed files are not splittable, so cap the records per file.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "compression": "snappy",
    "maxRecordsPerFile": "10000",
}

# Validate only the envelope, which is needed to identify the request. Malformed bodies are handled downstream.
_VALID_LINE_CONDITION = " AND ".join(
    [
        "torn_line IS NULL",
        *(f"{column} IS NOT NULL" for column in (*ATTEMPT_KEY, "fetched_at")),
    ]
)


class LandingZone(NamedTuple):
    """A landing folder and the format of its files."""

    folder: str
    file_format: str


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file`` under a folder with its ``size`` and the ``path`` to load it from, without opening it."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup="true")
    return files.selectExpr("_metadata.file_path AS file", "length AS size", "path")


def landed_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | Sequence[str],
    file_format: str,
) -> DataFrame:
    """Read a folder or list of files, adding the source ``file`` and capturing malformed JSON in ``torn_line``."""
    table = TABLES["api_responses"]
    if not isinstance(paths, str):
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines = reader.load(
        paths, file_format, f"{table.ddl}, torn_line string", **_READ_OPTIONS
    )
    return lines.selectExpr(*table.columns, "torn_line", "_metadata.file_path AS file")


def filter_valid_responses(lines: DataFrame) -> DataFrame:
    """Return the ``landed_lines`` rows that have a valid response envelope."""
    return lines.filter(_VALID_LINE_CONDITION).drop("torn_line")


def damaged(lines: DataFrame) -> DataFrame:
    """Return the distinct ``file`` and ``line`` of ``landed_lines`` rows that are corrupt or lack required fields."""
    line = F.coalesce(
        "torn_line",
        F.to_json(F.struct(*TABLES["api_responses"].columns), {"timeZone": "UTC"}),
    )
    return (
        lines.filter(f"NOT ({_VALID_LINE_CONDITION})")
        .select("file", line.alias("line"))
        .distinct()
    )


def read_landed_responses(
    spark: SparkSession, folder: str, file_format: str = "json"
) -> DataFrame:
    """Read all valid responses under a folder using the declared envelope schema."""
    return filter_valid_responses(landed_lines(spark.read, folder, file_format)).drop(
        "file"
    )


def land_as_json(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder as compressed JSON lines."""
    responses.write.mode("append").options(**_WRITE_OPTIONS).json(folder)


def register_landing_zone(spark: SparkSession, landing_zone: LandingZone) -> Replace:
    """Build the change that records a warehouse's landing zone, so reports can read responses in place."""
    qualified_zone = landing_zone._replace(
        folder=HadoopFileSystem(spark, landing_zone.folder).folder
    )
    return Replace(
        "last_landing",
        literal_table(spark, [qualified_zone], TABLES["last_landing"].ddl),
    )


def get_landing_zone(warehouse: Warehouse) -> LandingZone:
    """Return the location of the ``api_responses`` table, falling back to the last ingested landing zone."""
    if "api_responses" not in warehouse:
        return LandingZone(*warehouse["last_landing"].first())
    folders = warehouse.folders("api_responses")
    if len(folders) != 1:
        raise ValueError("api_responses must be in one folder; compact it first")
    return LandingZone(folders[0], "parquet")


def read_responses(warehouse: Warehouse) -> DataFrame:
    """Read the ``api_responses`` table, falling back to the responses in the last ingested landing zone."""
    if "api_responses" in warehouse:
        return warehouse["api_responses"]
    return read_landed_responses(warehouse.spark, *get_landing_zone(warehouse))
