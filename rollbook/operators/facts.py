"""Resolve dimension surrogate keys for enrollments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import Dimension
from rollbook.operators.calendar import date_key_lookup
from rollbook.operators.lookup import Lookup, join_lookups

_REJECT_REASON_SQL = """
    CASE
        WHEN enrollment_id IS NULL THEN 'no_id'
        WHEN student_sk IS NULL THEN 'no_student'
        WHEN course_sk IS NULL THEN 'no_course'
        WHEN instructor_sk IS NULL THEN 'no_instructor'
        WHEN date_sk IS NULL THEN 'no_date'
    END
"""


def resolve_enrollment_keys(
    enrollments: DataFrame,
    key_tables: Mapping[Dimension, DataFrame],
    calendar: DataFrame,
    max_rows: Mapping[Dimension, int] | None = None,
) -> DataFrame:
    """Return every enrollment with its surrogate keys and a reject ``reason`` (null for valid rows).

    ``key_tables`` has one table each for students, courses and instructors, with one row per valid id: the natural
    key, its surrogate key, and any extra columns to add to the facts. Only rejected rows keep their three natural
    keys; in valid rows they are set to null. ``max_rows`` gives upper bounds on the row counts of ``key_tables``.
    """
    lookups = [
        Lookup(table, dimension.key, "left", most_rows=(max_rows or {}).get(dimension))
        for dimension, table in key_tables.items()
    ]
    resolved = join_lookups(
        enrollments, date_key_lookup(calendar), *lookups
    ).selectExpr("*", f"{_REJECT_REASON_SQL} AS reason")
    return resolved.withColumns(
        {
            dimension.key: F.expr(f"if(reason IS NULL, NULL, {dimension.key})")
            for dimension in key_tables
        }
    )
