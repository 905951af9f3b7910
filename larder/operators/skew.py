"""Salted joins for skewed keys that adaptive query execution (AQE) does not split."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import task_count
from larder.sources.scratch import materialize

_SALTS_PER_TASK = 4
_ROWS_PER_PART = 256
_SAMPLING_INTERVAL = 32


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join to a lookup table with at most one row per non-null key, salting by the hash of ``spread_by``.

    AQE does not split a skewed key if an aggregation on that key comes just before or after the join, as when
    group totals are joined back. Lookup rows are replicated only for the salts that occur, so infrequent keys
    add little overhead.
    """
    salted = _with_salt(df, spread_by)
    salted_lookup = (
        salted.select(*join_keys, "salt")
        .distinct()
        .join(lookup_df, list(join_keys), how)
    )
    partitioned_lookup = salted_lookup.repartition(*join_keys, "salt")
    return salted.join(partitioned_lookup, [*join_keys, "salt"]).drop("salt")


def label_duplicates(
    df: DataFrame, owner_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Add ``first_owner`` and ``copies``: the minimum owner and the count of rows with the same non-null content.

    Duplicates are aggregated per salt and joined back on the salted key, so large groups do not cause skew.
    """
    salted = _with_salt(df, [owner_col])
    window = Window.partitionBy(*content_cols)
    group_stats = salted.groupBy(*content_cols, "salt").agg(
        F.min(F.min(owner_col)).over(window).alias("first_owner"),
        F.sum(F.count("*")).over(window).alias("copies"),
    )
    labelled = salted.join(
        group_stats.filter("copies > 1"), [*content_cols, "salt"], "left"
    ).drop("salt")
    return labelled.withColumn(
        "first_owner", F.coalesce("first_owner", owner_col)
    ).fillna(1, ["copies"])


def bucket_join(
    left: DataFrame, right: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join on a many-to-many key that may be skewed on both sides.

    The cost of a key is the product of its row counts on each side, which input sizes do not reveal. The left rows
    of a hot key are therefore salted, and its right rows are replicated for each salt. Hot keys are detected from a
    sample, which affects only partitioning: every matching pair is produced exactly once.
    """
    num_tasks = task_count(left.sparkSession)
    sampled = left.filter(F.pmod(F.hash(*spread_by), F.lit(_SAMPLING_INTERVAL)) == 0)
    num_parts = F.least(
        F.ceil(F.count("*") * _SAMPLING_INTERVAL / _ROWS_PER_PART),
        F.lit(_SALTS_PER_TASK * num_tasks),
    )
    hot_keys = materialize(
        sampled.groupBy(join_key).agg(num_parts.alias("parts")).filter("parts > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, join_key)
    num_salts = F.coalesce("parts", F.lit(1))
    salted = left.join(hot_keys, join_key, "left").withColumn(
        "salt", _salt(spread_by, num_salts)
    )
    replicated = right.join(hot_keys, join_key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted, replicated = (
        side.drop("parts").repartition(num_tasks, join_key, "salt")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [join_key, "salt"]).drop("salt")


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "salt", _salt(spread_by, F.lit(_SALTS_PER_TASK * task_count(df.sparkSession)))
    )


def _salt(spread_by: Sequence[str], num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*spread_by), num_salts)
