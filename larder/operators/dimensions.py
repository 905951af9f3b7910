"""Incremental loading of dimensions with unique names, using hashed surrogate keys instead of a global sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.schemas import Dimension


def surrogate_id(name: Column | str) -> Column:
    """Return the surrogate key for a new name: 63 bits of its hash.

    The key is deterministic across tasks and replays, so link and dimension tables can be written in parallel.
    Unlike with a sequential id, a new name does not inherit the orphaned links of a deleted row.
    Writers check the dimension for hash collisions before they publish.
    """
    return F.shiftrightunsigned(F.xxhash64(name), 1)


def find_new_members(
    names: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the distinct rows of ``names`` whose name is not in ``existing``, with new surrogate keys."""
    new_members = names.distinct().join(existing, dimension.name_column, "left_anti")
    return new_members.withColumn(
        dimension.id_column, surrogate_id(dimension.name_column)
    )


def with_member_ids(
    rows: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace each row's name with its existing id, falling back to the id that ``find_new_members`` assigns."""
    name_col = dimension.name_column
    id_col = dimension.id_column
    joined = rows.join(existing.select(name_col, id_col), name_col, "left")
    return joined.withColumn(id_col, F.coalesce(id_col, surrogate_id(name_col))).drop(
        name_col
    )
