"""Data quality checks on the exports. They are read-only and can run before a load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import PERIOD
from rollbook.functions.dates import Period
from rollbook.model import (
    DEPARTMENTS,
    DIMENSIONS,
    ENROLLMENTS,
    EXPORTS,
    FACT_DIMENSIONS,
    FACT_REJECTS,
    TEXT,
    Table,
)
from rollbook.operators import constraints
from rollbook.operators.calendar import build_calendar
from rollbook.operators.facts import resolve_enrollment_keys
from rollbook.operators.repeats import find_duplicate_candidates
from rollbook.operators.rows import union_all
from rollbook.operators.screening import members, validate_dimension_rows
from rollbook.sources.exports import Exports

# (child, parent) table pairs. The join key is the parent's key column, which has the same name in both tables.
FOREIGN_KEYS = (
    *((ENROLLMENTS, dimension.roster) for dimension in FACT_DIMENSIONS),
    *((dimension.roster, DEPARTMENTS) for dimension in FACT_DIMENSIONS),
)

GRAIN = ("student_id", "course_id", "instructor_id", "enrollment_date")


def missing_values(exports: Exports) -> DataFrame:
    """Count the nulls in each column that the warehouse requires."""
    return _check_each_export(
        exports, lambda df, table: constraints.null_counts(df, table.required)
    )


def repeated_ids(exports: Exports) -> DataFrame:
    """Find duplicate IDs in each export and report whether their rows are identical or conflicting."""
    return _check_each_export(
        exports, lambda df, table: constraints.find_duplicate_keys(df, table.key)
    )


def overlong_texts(exports: Exports) -> DataFrame:
    """Check each text column against its declared maximum length."""
    return _check_each_export(
        exports, lambda df, table: constraints.length_violation_counts(df, table.widths)
    )


def unlisted_ids(exports: Exports) -> DataFrame:
    """Find orphaned foreign keys to students, courses, instructors and departments."""
    return union_all(
        constraints.find_orphaned_keys(
            exports.read(child), parent.key, exports.read(parent)
        ).selectExpr(
            f"'{child.name}' AS table_name", f"'{parent.key}' AS column_name", "*"
        )
        for child, parent in FOREIGN_KEYS
    )


def find_grain_violations(enrollments: DataFrame) -> DataFrame:
    """Find duplicate combinations of student, course, instructor and date."""
    grouped = find_duplicate_candidates(
        enrollments.dropna(subset=GRAIN), GRAIN
    ).groupBy(*GRAIN)
    return grouped.agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT enrollment_id) AS distinct_ids"),
        F.expr("count(DISTINCT grade) AS distinct_grades"),
    ).filter("row_count > 1")


def find_invalid_roster_ids(exports: Exports) -> DataFrame:
    """Return the roster IDs that a strict load rejects, each with its first rejection ``reason`` and row count."""
    return union_all(
        validate_dimension_rows(
            exports.read(dimension.roster), dimension, check_widths=True
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            f"'{dimension.roster.name}' AS table_name",
            f"{dimension.key} AS id",
            "reason",
            "copies AS row_count",
        )
        for dimension in DIMENSIONS
    )


def find_invalid_enrollments(exports: Exports, period: Period = PERIOD) -> DataFrame:
    """Return the enrollments that an initial fact load would reject, each with its first rejection reason."""
    dimension_keys = {
        dimension: members(exports.read(dimension.roster), dimension).selectExpr(
            dimension.key, f"true AS {dimension.surrogate_key}"
        )
        for dimension in FACT_DIMENSIONS
    }
    resolved = resolve_enrollment_keys(
        exports.read(ENROLLMENTS), dimension_keys, build_calendar(exports.spark, period)
    )
    return resolved.filter("reason IS NOT NULL").selectExpr(*FACT_REJECTS.columns)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and total text length per column, to check a copy for data loss."""
    unpivoted = union_all(
        _unpivot_columns(table_name, df) for table_name, df in tables.items()
    )
    value_counts = unpivoted.groupBy(
        "table_name", "column_name", "is_text", "value"
    ).agg(F.expr("sum(weight) AS weight"))
    return value_counts.groupBy("table_name", "column_name").agg(
        F.expr("sum(weight) AS staged_rows"),
        F.expr("sum(if(value IS NULL, weight, 0)) AS null_values"),
        F.expr("count(value) AS distinct_values"),
        F.expr(
            "sum(if(is_text, coalesce(length(value), 0) * weight, NULL)) AS total_chars"
        ),
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot all values as strings, adding a zero-weight null per column so that empty tables are still reported."""
    placeholder = df.sparkSession.sql("SELECT 0L AS weight")
    weighted = df.selectExpr("*", "1L AS weight").unionByName(
        placeholder, allowMissingColumns=True
    )
    stack_args = ", ".join(
        f"'{field.name}', {field.dataType == TEXT}, string({field.name})"
        for field in df.schema
    )
    return weighted.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, is_text, value)",
        "weight",
    )


def _check_each_export(
    exports: Exports, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return union_all(
        check(exports.read(table), table).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in EXPORTS
    )
