"""Helpers for preserving input rows while an operator runs.

Operators compute their results on narrow tables and join them back once. Each input row is packed into the
``original`` struct so its columns cannot collide with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.numbering import number_rows
from rollbook.operators.sizing import fits_broadcast


def pack_rows(rows: DataFrame) -> DataFrame:
    return rows.select(F.struct("*").alias("original"))


def unpack_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the original columns plus ``extra_columns``, which replace any original columns with the same name."""
    row = F.col("original")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return rows.select(row.alias("original")).select("original.*")


def corpus_order(
    id_column: str = "doc_id", content_column: str = "text"
) -> list[Column]:
    """Return the sort keys for packed rows: id with nulls last, then content hash.

    The source partition id (``origin``) breaks ties between identical rows, so a sort can distribute any number of
    duplicates across tasks.
    """
    return [
        F.asc_nulls_last(f"original.{id_column}"),
        F.xxhash64(f"original.{content_column}"),
        F.col("origin"),
    ]


def pack_with_row_key(
    rows: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Pack the rows and add a unique ``row_key`` that increases in ``corpus_order``.

    If all ids are unique and non-null, the integer id is used as the key. Checking this costs one scan of the id
    column. Otherwise the rows are sorted, numbered and materialized, and each is treated as a separate document.
    """
    (ids_are_unique,) = rows.select(F.count("*") == F.count_distinct(id_column)).first()
    if ids_are_unique:
        return pack_rows(rows).select(
            F.col(f"original.{id_column}").cast("long").alias("row_key"), "original"
        )
    packed_rows = pack_rows(rows).withColumn("origin", F.spark_partition_id())
    return number_rows(
        packed_rows, "row_key", order_by=corpus_order(id_column, content_column)
    ).select("row_key", "original")


def join_on_row_key(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized table with at most one row per ``row_key``.

    Uses a broadcast or shuffle hash join to avoid sorting the texts.
    """
    build_side = (
        F.broadcast(results)
        if fits_broadcast(results)
        else results.hint("shuffle_hash")
    )
    return rows.join(build_side, "row_key", how)
