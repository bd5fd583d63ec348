"""Helpers to union, aggregate, replicate and compare rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sizing import num_shuffle_partitions

_COPIES_PER_CHUNK = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def sum_by(keys: Sequence[str], measures: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum ``measures`` by key across several DataFrames, treating missing measure columns as 0."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )


def replicate_rows(df: DataFrame, count_expr: str, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row the number of times given by the SQL ``count_expr``, adding a zero-based ``copy_no``.

    The counts come from the ``copies`` column of ``copy_counts``. If any is large, copies are generated in chunks
    distributed across tasks, at the cost of a shuffle.
    """
    if copy_counts.filter(f"copies > {_COPIES_PER_CHUNK}").isEmpty():
        return df.selectExpr("*", f"explode(sequence(0L, {count_expr} - 1)) AS copy_no")
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1, {_COPIES_PER_CHUNK}L)) AS _first"
    )
    salted = chunks.withColumn("_origin", F.spark_partition_id())
    repartitioned = salted.repartition(
        num_shuffle_partitions(df.sparkSession), *salted.columns
    )
    chunk_end = f"least(_first + {_COPIES_PER_CHUNK}, {count_expr}) - 1"
    return repartitioned.selectExpr(
        *df.columns, f"explode(sequence(_first, {chunk_end})) AS copy_no"
    )


def compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on both sides, as ``rows_before`` and ``rows_after``.

    This takes one shuffle, whereas running ``exceptAll`` in both directions takes two.
    """
    combined = before.selectExpr("*", "false AS _after").unionByName(
        after.selectExpr("*", "true AS _after")
    )
    return combined.groupBy(*before.columns).agg(
        F.expr("count_if(NOT _after) AS rows_before"),
        F.expr("count_if(_after) AS rows_after"),
    )
