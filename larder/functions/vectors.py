"""Arithmetic on numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Return the sum of the array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
