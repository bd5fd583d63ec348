"""Star schema interface for reports: fact rows joined to the requested dimension attributes.

Reports are written once against ``Star`` and run on a published warehouse (``PublishedStar``) or directly on the
exports (``LiveStar``), which returns the same results as an initial load without writing the warehouse.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import PERIOD, RUN_TIME
from rollbook.functions.dates import Period, date_key, timestamp_literal
from rollbook.model import (
    CALENDAR,
    COURSE,
    DEPARTMENT,
    ENROLLMENTS,
    FACT_DIMENSIONS,
    FACTS,
    INSTRUCTOR,
    STUDENT,
    Dimension,
)
from rollbook.operators.calendar import build_calendar
from rollbook.operators.distinct import count_distinct_keys
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import replicate_rows
from rollbook.operators.screening import members
from rollbook.plans.reporting.measures import count_distinct_members
from rollbook.sources.exports import Exports
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Release

# Attributes available to reports, mapped to their source dimension columns.
ATTRIBUTES = {
    STUDENT: {
        "student_id": "student_id",
        "first_name": "first_name",
        "last_name": "last_name",
        "gender": "gender",
        "student_department_id": "department_id",
    },
    COURSE: {
        "course_id": "course_id",
        "course_name": "course_name",
        "course_credits": "credits",
        "course_department_id": "department_id",
    },
    INSTRUCTOR: {
        "instructor_id": "instructor_id",
        "instructor_name": "instructor_name",
        "instructor_department_id": "department_id",
    },
}
CALENDAR_ATTRIBUTES = {
    "enrollment_year": "year",
    "enrollment_month": "month",
    "enrollment_quarter": "quarter",
    "enrollment_day": "day_name",
    "is_weekend": "is_weekend",
    "enrollment_month_name": "month_name",
}

# Fact columns that every ``Star`` implementation provides. Each row represents ``weight`` identical facts.
MEASURED_COLUMNS = (
    *(dimension.surrogate_key for dimension in FACT_DIMENSIONS),
    *("date_sk", "enrollment_date", "semester", "grade", "credits", "weight"),
)


@dataclass(frozen=True)
class Selection:
    """The dashboard's three filters. None disables a filter; null values never match an active filter."""

    student_departments: Sequence[str] | None = None
    semester: str | None = None
    grade: str | None = None

    def of_facts(self, facts_df: DataFrame) -> DataFrame:
        for column, value in (("semester", self.semester), ("grade", self.grade)):
            if value is not None:
                facts_df = facts_df.filter(F.col(column) == value)
        return facts_df

    def restricts(self, dimension: Dimension) -> bool:
        return dimension is STUDENT and self.student_departments is not None

    def of_dimension(self, dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
        if not self.restricts(dimension):
            return dimension_df
        return dimension_df.filter(
            F.col("department_id").isin(list(self.student_departments))
        )


NO_FILTERS = Selection()


class Star(ABC):
    """Read interface for a fact table and its dimensions."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return one dimension row per surrogate key, with at least that key and the source table's columns."""

    @abstractmethod
    def facts(self, *attributes: str) -> DataFrame:
        """Return the filtered facts, with at least ``MEASURED_COLUMNS`` and the requested attributes."""

    def join(self, df: DataFrame, *lookups: Lookup) -> DataFrame:
        return join_lookups(df, *lookups)

    def totals(
        self, facts_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Compute ``aggregates`` and ``unique_students`` over this star's facts, grouped by non-null ``group_cols``."""
        return facts_df.groupBy(*group_cols).agg(
            *aggregates, count_distinct_members(STUDENT)
        )

    def with_department(self, dimension: Dimension) -> DataFrame:
        """Join ``department_name`` to the dimension, dropping rows with no matching department."""
        departments_df = self.dimension(DEPARTMENT).selectExpr(
            "department_id", "department_name"
        )
        return self.join(
            self.dimension(dimension), Lookup(departments_df, "department_id")
        )

    def pinned(self, *attributes: str) -> Star:
        """Return a star with materialized facts, for reuse by reports that need only the given attributes."""
        return _PinnedStar(
            self,
            materialize(
                self.facts(*attributes).select(*MEASURED_COLUMNS, *attributes), "facts"
            ),
        )

    def leading(self, dimension: Dimension, ranked_df: DataFrame, limit: int) -> Star:
        """Return a star with facts filtered to the top ``limit`` keys in ``ranked_df``, without attributes."""
        top_keys_df = F.broadcast(
            ranked_df.limit(limit).select(dimension.surrogate_key)
        )
        return _PinnedStar(
            self, self.facts().join(top_keys_df, dimension.surrogate_key, "left_semi")
        )


@dataclass(frozen=True)
class PublishedStar(Star):
    """Star schema backed by a warehouse release. Only the dimensions that a report needs are joined."""

    release: Release
    selection: Selection = NO_FILTERS

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.release.read(dimension.table.name)

    def facts(self, *attributes: str) -> DataFrame:
        return self.fact_rows(*attributes).selectExpr("*", "1L AS weight")

    def totals(
        self, facts_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Count distinct students separately, since two distinct counts in one aggregation would triple the rows."""
        student_counts_df = count_distinct_keys(
            facts_df, group_cols, STUDENT.surrogate_key, "unique_students"
        )
        return (
            facts_df.groupBy(*group_cols)
            .agg(*aggregates)
            .join(student_counts_df, list(group_cols), "left")
        )

    def fact_rows(self, *attributes: str) -> DataFrame:
        """Return one row per fact matching the filters, with all fact table columns and the requested attributes."""
        lookups = _build_calendar_lookups(
            lambda: self.release.read(CALENDAR.name), attributes
        )
        for dimension in FACT_DIMENSIONS:
            select_exprs = _build_select_exprs(ATTRIBUTES[dimension], attributes)
            if select_exprs or self.selection.restricts(dimension):
                dimension_df = self.selection.of_dimension(
                    dimension, self.dimension(dimension)
                )
                lookup_df = dimension_df.selectExpr(
                    dimension.surrogate_key, *select_exprs
                )
                has_only_ids = all(
                    name.endswith("_id") for name in lookup_df.columns[1:]
                )
                max_rows = (
                    self.release.row_count(dimension.table.name)
                    if has_only_ids
                    else None
                )
                lookups.append(
                    Lookup(lookup_df, dimension.surrogate_key, most_rows=max_rows)
                )
        return self.join(
            self.selection.of_facts(self.release.read(FACTS.name)), *lookups
        )


@dataclass(frozen=True)
class LiveStar(Star):
    """Star schema computed from source rows, equivalent to an initial load. Natural keys serve as surrogate keys."""

    enrollments: DataFrame
    members_of: Callable[[Dimension], DataFrame]
    period: Period = PERIOD
    selection: Selection = NO_FILTERS
    run_time: datetime = RUN_TIME

    @classmethod
    def of(
        cls,
        exports: Exports,
        period: Period = PERIOD,
        selection: Selection = NO_FILTERS,
    ) -> LiveStar:
        get_members = cache(
            lambda dimension: members(exports.read(dimension.roster), dimension)
        )
        return cls(exports.read(ENROLLMENTS), get_members, period, selection)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.members_of(dimension).selectExpr(
            f"{dimension.key} AS {dimension.surrogate_key}", "*"
        )

    def facts(self, *attributes: str) -> DataFrame:
        valid_df = self.enrollments.filter(
            F.isnotnull("enrollment_id") & self.period.contains("enrollment_date")
        )
        surrogate_keys = {
            dimension.surrogate_key: F.col(dimension.key)
            for dimension in FACT_DIMENSIONS
        }
        facts_df = self.selection.of_facts(valid_df).withColumn(
            "date_sk", date_key("enrollment_date")
        )

        lookup_attributes = [
            name for name in attributes if name not in ENROLLMENTS.columns
        ]
        lookups = _build_calendar_lookups(
            lambda: build_calendar(facts_df.sparkSession, self.period),
            lookup_attributes,
        )
        for dimension in FACT_DIMENSIONS:
            measure_exprs = (
                ["credits", "copies AS weight"] if dimension is COURSE else []
            )
            dimension_df = self.selection.of_dimension(
                dimension, self.members_of(dimension)
            )
            select_exprs = _build_select_exprs(ATTRIBUTES[dimension], lookup_attributes)
            lookups.append(
                Lookup(
                    dimension_df.selectExpr(
                        dimension.key, *measure_exprs, *select_exprs
                    ),
                    dimension.key,
                )
            )
        return self.join(facts_df, *lookups).withColumns(surrogate_keys)

    def fact_rows(self, *attributes: str) -> DataFrame:
        """Return one row per fact matching the filters. ``enrollment_sk`` is unique in the result but not persisted."""
        generated_cols = {
            "enrollment_sk": F.monotonically_increasing_id() + 1,
            "created_at": timestamp_literal(self.run_time),
        }
        return replicate_rows(
            self.facts(*attributes), "weight", self.members_of(COURSE)
        ).withColumns(generated_cols)


@dataclass(frozen=True)
class _PinnedStar(Star):
    star: Star
    fixed_facts: DataFrame

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.star.dimension(dimension)

    def facts(self, *attributes: str) -> DataFrame:
        return self.fixed_facts.selectExpr(*MEASURED_COLUMNS, *attributes)


def _build_select_exprs(
    column_mapping: Mapping[str, str], attributes: Sequence[str]
) -> list[str]:
    return [
        f"{source_col} AS {alias}"
        for alias, source_col in column_mapping.items()
        if alias in attributes
    ]


def _build_calendar_lookups(
    get_calendar: Callable[[], DataFrame], attributes: Sequence[str]
) -> list[Lookup]:
    select_exprs = _build_select_exprs(CALENDAR_ATTRIBUTES, attributes)
    return (
        [Lookup(get_calendar().selectExpr("date_sk", *select_exprs), "date_sk")]
        if select_exprs
        else []
    )
