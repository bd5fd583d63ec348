"""Database-style constraint checks, implemented as queries that report violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import ConstraintViolation
from rollbook.functions.comparison import trimmed_length
from rollbook.model import TEXT
from rollbook.operators.repeats import find_duplicate_candidates
from rollbook.operators.rows import sum_by, union_all


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total_rows`` and ``null_rows`` per ``column_name``, computed in a single scan."""
    stat_structs = ", ".join(
        f"struct('{name}', count(*), count_if({name} IS NULL))" for name in columns
    )
    stats = df.selectExpr(f"array({stat_structs}) AS cells")
    return stats.selectExpr("inline(cells) AS (column_name, total_rows, null_rows)")


def length_violation_counts(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return ``max_allowed``, ``too_long_rows`` and the ``longest`` length per ``column_name``, in a single scan."""
    lengths = df.select(*(trimmed_length(name).alias(name) for name in max_lengths))
    stat_structs = ", ".join(
        f"struct('{name}', {limit}, count_if({name} > {limit}), max({name}))"
        for name, limit in max_lengths.items()
    )
    stats = lengths.selectExpr(f"array({stat_structs}) AS cells")
    return stats.selectExpr(
        "inline(cells) AS (column_name, max_allowed, too_long_rows, longest)"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``id`` with its ``row_count`` and whether its rows differ (``is_conflict``)."""
    row_counts = (
        find_duplicate_candidates(df.filter(f"{key} IS NOT NULL"), [key])
        .groupBy(*df.columns)
        .count()
    )
    key_counts = row_counts.groupBy(key).agg(
        F.expr("sum(count) AS row_count"), F.expr("count(*) AS distinct_rows")
    )
    return key_counts.filter("row_count > 1").selectExpr(
        f"{key} AS id", "row_count", "distinct_rows", "distinct_rows > 1 AS is_conflict"
    )


def find_orphaned_keys(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return each key in ``child`` that is absent from ``parent`` as ``missing_id``, with its ``orphan_rows`` count.

    Both tables go through a single aggregation. An anti join would only be skew-safe after the count, but the
    optimizer may push it below the aggregation, sending all rows of a hot key to a single task.
    """
    child_keys = child.filter(f"{column} IS NOT NULL").selectExpr(
        f"{column} AS missing_id", "1 AS orphan_rows"
    )
    parent_keys = parent.selectExpr(f"{column} AS missing_id", "1 AS listings")
    return (
        sum_by(["missing_id"], ["orphan_rows", "listings"], child_keys, parent_keys)
        .filter("listings = 0")
        .drop("listings")
    )


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on ``column`` over the rows of ``table`` that match the SQL predicate ``where``.

    The tables in ``used_by`` reference these values through a foreign key column of the same name.
    """

    table: str
    column: str
    where: str = "true"
    used_by: tuple[str, ...] = ()


def find_key_violations(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]
) -> DataFrame:
    """Return one row per key that violates uniqueness or referential integrity.

    ``repeated_rows`` counts duplicates beyond a value's first row; ``missing_values`` counts distinct orphaned values.

    Each table is scanned once, however many keys it defines or references, and all keys share one aggregation. Integer
    keys are packed into 64-bit bitmaps, so that dense surrogate keys shrink by a factor of 64 before the shuffle.
    """
    key_values = union_all(
        _extract_key_values(name, df, keys) for name, df in tables.items()
    )
    bit_mask = "shiftleft(1L, int(coalesce(number & 63, 0)))"
    defined_bits = f"bit_or(if(defines, {bit_mask}, 0))"
    all_bits = f"bit_or({bit_mask})"
    bucket_counts = key_values.groupBy(
        "slot", F.expr("shiftright(number, 6)"), "text"
    ).agg(
        F.expr(f"count_if(defines) - bit_count({defined_bits}) AS repeated"),
        F.expr(f"bit_count({all_bits} & ~{defined_bits}) AS missing"),
    )
    violations = bucket_counts.filter("repeated + missing > 0").select(
        F.lit([key.table for key in keys])[F.col("slot")].alias("table_name"),
        F.lit([key.column for key in keys])[F.col("slot")].alias("column_name"),
        F.expr("repeated AS repeated_rows"),
        F.expr("missing AS missing_values"),
    )
    return sum_by(
        ["table_name", "column_name"], ["repeated_rows", "missing_values"], violations
    )


def validate_keys(tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]) -> None:
    """Raise ``ConstraintViolation`` if any unique or foreign key constraint is violated."""
    if violations := find_key_violations(tables, keys).collect():
        raise ConstraintViolation(
            f"keys are broken: {[row.asDict() for row in violations]}"
        )


def _extract_key_values(
    table_name: str, df: DataFrame, keys: Sequence[UniqueKey]
) -> DataFrame:
    """Unpivot the table's unique and foreign key columns into one row per non-null value."""
    stack_args = []
    for key_index, key in enumerate(keys):
        if table_name == key.table or table_name in key.used_by:
            value = (
                f"if({key.where}, {key.column}, NULL)"
                if table_name == key.table
                else key.column
            )
            number, text = (
                ("NULL", value)
                if df.schema[key.column].dataType == TEXT
                else (value, "NULL")
            )
            stack_args.append(
                f"{key_index}, bigint({number}), string({text}), {table_name == key.table}"
            )
    stacked = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, number, text, defines)"
    )
    return stacked.filter("number IS NOT NULL OR text IS NOT NULL")
