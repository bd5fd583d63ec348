"""Integer ratios with exact decimal rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded to two decimal places (half away from zero), or null if the denominator is 0.

    Uses decimal division because a double represents 201/200 as slightly less than 1.005.
    """
    return F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    ).cast("decimal(12,2)")


def percentage(subset_col: str, total_col: str) -> Column:
    """Return a subset count as a percentage of the total count, rounded to two decimal places."""
    return rounded_ratio(F.col(subset_col) * 100, F.col(total_col)).cast("decimal(5,2)")
