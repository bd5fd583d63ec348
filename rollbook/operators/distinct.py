"""Exact distinct counts of integer keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_keys(
    df: DataFrame, group_columns: Sequence[str], key: str, output_column: str
) -> DataFrame:
    """Count the distinct non-null values of the integer column ``key`` per group, as ``output_column``.

    Values are packed into 64-bit bitmaps, so that dense keys shrink by up to a factor of 64 before the shuffle, and a
    large group is still distributed across tasks.
    """
    bitmaps = df.groupBy(*group_columns, F.expr(f"shiftright({key}, 6)")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS _bits")
    )
    return bitmaps.groupBy(*group_columns).agg(
        F.expr(f"coalesce(sum(bit_count(_bits)), 0) AS {output_column}")
    )
