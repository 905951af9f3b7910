"""Merge-on-read upserts for an append-only table: each load appends rows, and reads return each key's latest load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_replacement_load(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add tombstones so the load supersedes all earlier rows for ``keys_df``, including keys with no new rows."""
    return df.unionByName(
        keys_df.withColumn("removed", F.lit(True)), allowMissingColumns=True
    )


def get_current_rows(
    base_load: DataFrame,
    incremental_loads: DataFrame,
    keys: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Return the non-tombstone rows of each key's highest ``load_number``, using one join for any number of loads.

    The base load usually holds most of the data. Only the incremental loads' keys are aggregated, so they can often
    be broadcast. If they are too large, pass ``partitions`` to use a shuffle hash join. Each task then holds only
    its partition of those keys in memory, and the rows are streamed without sorting.
    """
    latest = incremental_loads.groupBy(*keys).agg(
        F.max("load_number").alias("latest_load")
    )
    loads = base_load.unionByName(incremental_loads)
    if partitions:
        loads = loads.repartition(partitions, *keys)
        latest = latest.repartition(partitions, *keys).hint("shuffle_hash")
    loads = loads.join(latest, list(keys), "left")
    return loads.filter(
        "(latest_load IS NULL OR load_number = latest_load) AND removed IS NULL"
    )
