"""Single-pass heavy hitter detection, with memory usage independent of cardinality."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The error of Spark's frequent-items sketch is at most this factor * row count / number of tracked items.
_SKETCH_ERROR_FACTOR = 3.5


def find_heavy_hitters(
    rows: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find the values of a non-null column that occur in at least ``min_share`` of rows, with their ``approx_count``.

    Counts are accurate to within ``error`` times the row count, and no value with a share below
    ``min_share - error`` is reported. Tasks shuffle only their fixed-size sketches.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be above 0 and below the least share")
    max_results = math.ceil(1 / (min_share - error))
    max_items_tracked = max(max_results, math.ceil(_SKETCH_ERROR_FACTOR / (error / 2)))
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_results), F.lit(max_items_tracked)
    )
    top_items = rows.agg(sketch.alias("leaders"), F.count("*").alias("total")).select(
        "total", F.inline("leaders")
    )
    heavy_hitters = top_items.filter(
        F.col("count") >= F.col("total") * (min_share - error / 2)
    )
    return heavy_hitters.select(
        F.col("item").alias(column), F.col("count").alias("approx_count")
    )
