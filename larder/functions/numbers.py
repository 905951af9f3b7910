"""Exact decimal arithmetic. Silver values are rounded half-even, and published metrics half-up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schemas import (
    AMOUNT_SUM_TYPE,
    CLEAN_AMOUNT_TYPE,
    MEAN_TYPE,
    PERCENTAGE_TYPE,
)


def clean_amount(amount: Column | str) -> Column:
    """Round a nutrient amount half-even to one decimal place."""
    return F.bround(amount, 1).cast(CLEAN_AMOUNT_TYPE)


def ratio(
    numerator: Column, denominator: Column, result_type: str = MEAN_TYPE
) -> Column:
    """Return the quotient rounded half-up to two decimal places, or null if the denominator is zero.

    Also used for means to avoid double rounding: ``avg`` first rounds to five places, so 0.0049975 would become 0.01.
    """
    return F.round(F.try_divide(numerator.cast(AMOUNT_SUM_TYPE), denominator), 2).cast(
        result_type
    )


def percentage(count_col: str, total_col: str) -> Column:
    """Return ``count_col`` as a percentage of ``total_col``, from 0.00 to 100.00."""
    return ratio(F.col(count_col) * 100, F.col(total_col), PERCENTAGE_TYPE)


def exact_share(count_col: str, total_col: str) -> Column:
    """Divide two counts with enough precision to distinguish any two ratios over up to 10^12 rows."""
    return F.col(count_col).cast("decimal(25,12)") / F.col(total_col).cast(
        "decimal(13,0)"
    )
