"""Deduplication, ranking, filtering and validation by key, without shuffling all rows of a hot key to one task."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Limits a broadcast of integer keys to a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

_EXAMPLES_SHOWN = 10

RowFilter = Callable[[DataFrame], DataFrame]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Each task shuffles only its first row per key."""
    return _deduplicate_by_key(
        rows, key, F.min_by(_non_key_struct(rows, key), F.struct(*order_by))
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(
        rows, key, F.max_by(_non_key_struct(rows, key), F.struct(*order_by))
    )


def last_wide_row_per_key(
    rows: DataFrame, key: Sequence[str], version_col: str, partitions: int
) -> DataFrame:
    """Like ``last_per_key``, for rows too wide to sort a whole input split. Reads the input twice.

    Each key's latest version is computed from ``key`` and ``version_col`` alone. The full rows are then hash-joined to
    the result in ``partitions`` tasks, which spreads out a hot key's versions. Only matches are sorted, to break ties.
    """
    # Struct equality is null-safe. Both sides must have exactly the same type, or the join shuffles them again.
    join_key = (
        F.struct(*key, version_col)
        .cast(rows.select(*key, version_col).schema.simpleString())
        .alias("key_and_version")
    )
    latest_versions = rows.groupBy(*key).agg(F.max(version_col).alias(version_col))
    latest_keys = (
        latest_versions.select(join_key)
        .repartition(partitions, "key_and_version")
        .hint("shuffle_hash")
    )
    matches = (
        rows.select("*", join_key)
        .repartition(partitions, "key_and_version")
        .join(latest_keys, "key_and_version")
    )
    return last_per_key(matches, ["key_and_version"], [version_col]).select(
        rows.columns
    )


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.struct(*(column for column in rows.columns if column not in key))


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    return rows.groupBy(*key).agg(agg_expr.alias("chosen")).select(*key, "chosen.*")


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based ``rank``.

    Spark also applies limits of up to 1000 before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Appending only these rows makes replays idempotent."""
    return rows.join(existing.select(*key).distinct(), list(key), "left_anti")


def with_membership_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``keys``, which must be distinct."""
    return rows.join(keys.withColumn(name, F.lit(True)), keys.columns, "left").fillna(
        {name: False}
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. The input should be narrow and cheap to read twice."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def build_key_filter(keys: DataFrame) -> RowFilter:
    """Build a pre-filter that drops rows with no match in ``keys``, using a broadcast semi-join if possible.

    Joining a small batch then scans a large table instead of shuffling it. The keys are counted first,
    so they should be cheap to read twice. If there are too many to broadcast, the filter is a no-op, so the
    caller must always perform the join as well.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return keep_all
    return lambda rows: rows.join(F.broadcast(keys), keys.columns, "left_semi")


def keep_all(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (a no-op filter)."""
    return rows


def require_unique(checks: dict[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Raise ``ValueError`` if any labelled (rows, key) check finds duplicate keys. All checks share one aggregation."""
    if not checks:
        return
    keys = union_all(
        rows.selectExpr(
            f"'{label}' AS label", f"to_json(struct({', '.join(key)})) AS key"
        )
        for label, (rows, key) in checks.items()
    )
    duplicates = (
        keys.groupBy("label", "key")
        .count()
        .filter("count > 1")
        .orderBy("label", "key")
        .take(_EXAMPLES_SHOWN)
    )
    if duplicates:
        raise ValueError(
            f"Repeated keys: {'; '.join(f'{row.label} {row.key}' for row in duplicates)}"
        )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same column names."""
    return reduce(DataFrame.unionByName, tables)
