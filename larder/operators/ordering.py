"""Exact order-dependent calculations over groups that are too large for a single window partition.

Each splits the sort order into range buckets (the ``slice`` column), processes the buckets in parallel, and
combines the results using one summary row per bucket.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from larder.session import task_count
from larder.sources.scratch import materialize

# A bucket spans about 3% of its values' magnitude, which gives under 2,000 buckets for a decimal(14,1).
_SLICES_PER_LOG_UNIT = 32


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``frequency``, count of rows ``below`` and group ``total`` per group and distinct non-null value.

    Group columns must not be null.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    bucketed = counts.withColumn("slice", _log_bucket(value_col))
    bucket_counts = bucketed.groupBy(*group_cols, "slice").agg(
        F.sum("frequency").alias("frequency")
    )
    offsets = bucket_counts.select(
        *group_cols,
        "slice",
        _sum_preceding("frequency", group_cols, "slice").alias("offset"),
        F.sum("frequency").over(Window.partitionBy(*group_cols)).alias("total"),
    )
    count_below = F.col("offset") + _sum_preceding(
        "frequency", [*group_cols, "slice"], value_col
    )
    return bucketed.join(offsets, [*group_cols, "slice"]).select(
        *group_cols, value_col, "frequency", count_below.alias("below"), "total"
    )


def order_statistics(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return each group's ``total`` and its values at the named 1-based positions of a ``cumulative_histogram``."""
    cumulative_count = F.col("below") + F.col("frequency")
    aggs = [
        F.min(F.when(cumulative_count >= pos, F.col(value_col))).alias(name)
        for name, pos in positions.items()
    ]
    return histogram.groupBy(*group_cols).agg(F.max("total").alias("total"), *aggs)


def percentile_position(percent: int) -> Column:
    """Return the nearest-rank position: ``percent`` of a histogram's total, rounded up."""
    return F.expr(f"(total * {percent} + 99) div 100")


def with_max_before(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``max_before``, the maximum over a group's preceding rows. ``order_col`` must be numeric, unique per group."""
    bucketed = df.withColumn("slice", _log_bucket(order_col))
    maxima = bucketed.groupBy(*group_cols, "slice").agg(
        F.max(value_col).alias("highest")
    )
    prior = maxima.select(
        *group_cols,
        "slice",
        F.max("highest").over(_preceding_window(group_cols, "slice")).alias("carried"),
    )
    max_before = F.greatest(
        "carried",
        F.max(value_col).over(_preceding_window([*group_cols, "slice"], order_col)),
    )
    return (
        bucketed.join(prior, [*group_cols, "slice"])
        .withColumn("max_before", max_before)
        .drop("slice", "carried")
    )


def with_row_numbers(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a global 1-based ``row_number``. ``order_cols`` must uniquely identify a row."""
    bucketed = _with_range_buckets(df, order_cols)
    sizes = dict(bucketed.groupBy("slice").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    offset = F.get(F.lit(offsets).cast("array<bigint>"), "slice")
    local_row_number = F.row_number().over(
        Window.partitionBy("slice").orderBy(*order_cols)
    )
    return bucketed.withColumn("row_number", offset + local_row_number).drop("slice")


def collapse_runs(
    df: DataFrame, key_col: str, order_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null state into one row per run (gaps and islands).

    A run has a 1-based ``run_number``, a ``row_count``, ``starts_at`` from its first row, and
    ``ends_at`` from the next run's first row. ``order_col`` must be unique within a key.
    """
    bucket_window = Window.partitionBy(key_col, "slice").orderBy(order_col)
    key_window = Window.partitionBy(key_col).orderBy("slice")
    state_changed = ~F.col(state_col).eqNullSafe(F.lag(state_col).over(bucket_window))
    local_runs = (
        _with_range_buckets(
            df.select(key_col, order_col, state_col), [key_col, order_col]
        )
        .withColumns(
            {"changed": state_changed, "next_at": F.lead(order_col).over(bucket_window)}
        )
        .withColumn("local_run", F.count_if("changed").over(bucket_window))
    )
    bucket_summaries = local_runs.groupBy(key_col, "slice").agg(
        F.min_by(state_col, order_col).alias("first_state"),
        F.max_by(state_col, order_col).alias("last_state"),
        F.min(order_col).alias("first_at"),
        F.max("local_run").alias("runs"),
    )
    continues_run = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(key_window))
        .cast("int")
    )
    offsets = bucket_summaries.withColumn(
        "started", F.col("runs") - continues_run
    ).select(
        key_col,
        "slice",
        (F.sum("started").over(key_window) - F.col("runs")).alias("offset"),
        F.lead("first_at").over(key_window).alias("next_slice_at"),
    )
    return (
        local_runs.join(offsets, [key_col, "slice"])
        .groupBy(
            key_col,
            (F.col("offset") + F.col("local_run")).alias("run_number"),
            state_col,
        )
        .agg(
            F.min(order_col).alias("starts_at"),
            F.max_by(F.coalesce("next_at", "next_slice_at"), order_col).alias(
                "ends_at"
            ),
            F.count("*").alias("row_count"),
        )
    )


def _log_bucket(value_col: str) -> Column:
    """Return a log-scale bucket number that is non-decreasing in the value and needs no pass over the data."""
    value = F.col(value_col).cast("double")
    # Non-nullable, so joins on it infer no IS NOT NULL filter and both sides can reuse their input's shuffle.
    return F.coalesce(
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _SLICES_PER_LOG_UNIT),
        F.lit(0),
    )


def _with_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Assign similarly sized range buckets as ``slice``. The bounds are sampled, so the result is materialized."""
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_cols)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _preceding_window(group_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding(value_col: str, group_cols: Sequence[str], order_col: str) -> Column:
    return F.coalesce(
        F.sum(value_col).over(_preceding_window(group_cols, order_col)), F.lit(0)
    )
