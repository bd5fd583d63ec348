"""Time series over a fixed set of periods, such as the months of a year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gap_free_series(
    df: DataFrame, key: str, period_col: str, periods: range, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure by key and period, filling empty periods with zero.

    ``previous`` is the first measure lagged by one period, and null in the first period. Periods are pivoted into
    arrays and then exploded, which takes one shuffle and avoids both a cross join with the periods and a window.
    """
    sums = [
        F.expr(
            f"array({', '.join(f'sum(if({period_col} = {period}, {measure}, 0))' for period in periods)}) AS {measure}"
        )
        for measure in measures
    ]
    exploded = (
        df.groupBy(key)
        .agg(*sums)
        .selectExpr("*", f"explode(sequence(0, {len(periods) - 1})) AS place")
    )
    return exploded.selectExpr(
        key,
        f"{periods.start} + place * {periods.step} AS {period_col}",
        *(f"{measure}[place] AS {measure}" for measure in measures),
        f"get({measures[0]}, place - 1) AS previous",
    )
