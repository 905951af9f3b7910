"""The silver watermark: the latest bronze ``loaded_at`` that has been processed."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from larder.functions.times import from_micros
from larder.schemas import TABLES
from larder.sources.literals import literal_table
from larder.sources.warehouse import Replace, Warehouse


def read_watermark(
    warehouse: Warehouse, default: datetime | None = None
) -> datetime | None:
    """Return the stored watermark, or ``default`` if the ``load_marks`` table does not exist."""
    if "load_marks" not in warehouse:
        return default
    row = (
        warehouse["load_marks"]
        .filter("consumer = 'silver'")
        .select(F.unix_micros("last_loaded_at"))
        .first()
    )
    return from_micros(row[0]) if row else None


def build_watermark_change(spark: SparkSession, watermark: datetime | None) -> Replace:
    """Build the change that stores a new watermark."""
    return Replace(
        "load_marks",
        literal_table(spark, [("silver", watermark)], TABLES["load_marks"].ddl),
    )
