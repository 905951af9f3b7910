"""Helpers that evaluate an expensive expression once, where Catalyst would inline it at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def explode_non_null(value: Column) -> Column:
    """Return a generator expression that yields ``value`` and drops the row if it is null.

    A filter gives the same result, but predicate pushdown would duplicate the expression.
    """
    return F.explode(F.array_compact(F.array(value)))
