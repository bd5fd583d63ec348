"""Consecutive row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import RollbookError
from rollbook.sources.literals import literal_table
from rollbook.sources.scratch import materialize_with_metrics

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
_PARTITION_ID_EXPR = f"shiftright(_position, {_ROW_INDEX_BITS})"
_ROW_INDEX_EXPR = f"(_position & {2**_ROW_INDEX_BITS - 1})"


def number_rows(
    rows: DataFrame,
    name: str,
    *,
    after: int = 0,
    order_by: Sequence[str | Column] = (),
    where: str = "true",
) -> DataFrame:
    """Add a column ``name`` of consecutive row numbers starting at ``after + 1``.

    With ``order_by``, numbers follow that order regardless of the input's order and partitioning. Without it, the
    order is arbitrary and the rows are not shuffled. Rows that fail the SQL condition ``where`` get null.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions. They are
    materialized in between, so a task retry cannot assign a row a different number and the result is cheap to
    reuse.
    """
    ordered = rows.orderBy(*order_by) if order_by else rows
    indexed = ordered.selectExpr(
        "*", f"CASE WHEN {where} THEN monotonically_increasing_id() END AS _position"
    )
    materialized, metrics = materialize_with_metrics(
        indexed, "numbered", last_partition=F.expr(f"max({_PARTITION_ID_EXPR})")
    )
    if not metrics["last_partition"]:
        return materialized.selectExpr(
            *rows.columns, f"{after + 1} + _position AS {name}"
        )
    # Safe to broadcast: one 16-byte entry per task that wrote rows, regardless of the row count.
    offsets = F.broadcast(_partition_offsets(materialized))
    with_offsets = materialized.join(
        offsets, F.expr(f"{_PARTITION_ID_EXPR} = _partition"), "left"
    )
    return with_offsets.selectExpr(
        *rows.columns, f"{after + 1} + _offset + {_ROW_INDEX_EXPR} AS {name}"
    )


def _partition_offsets(df: DataFrame) -> DataFrame:
    partition_stats = (
        df.filter("_position IS NOT NULL")
        .groupBy(F.expr(_PARTITION_ID_EXPR))
        .agg(F.expr("count(*)"), F.expr(f"max({_ROW_INDEX_EXPR})"))
    )
    offsets, total = [], 0
    for partition_id, row_count, max_index in sorted(partition_stats.collect()):
        if max_index != row_count - 1:
            raise RollbookError(
                f"Spark left gaps between the row positions of partition {partition_id}"
            )
        offsets.append({"_partition": partition_id, "_offset": total})
        total += row_count
    return literal_table(df.sparkSession, offsets, "_partition bigint, _offset bigint")
