"""Materialized dashboard tables and supporting data for the three dashboard filters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import COURSE, STUDENT
from rollbook.operators.rows import sum_by, union_all
from rollbook.plans.reporting import charts, measures, views
from rollbook.plans.reporting.star import Star
from rollbook.session import run_concurrently
from rollbook.sources.store import Draft, Release, Store

SUMMARIES = {
    "department_summary": views.department_summary,
    "course_performance": views.course_performance,
    "monthly_trends": views.monthly_trends,
    "instructor_workload": views.instructor_workload,
}
CHART_DATA = "chart_data"
FILTER_CUBE = "filter_cube"
FILTERS = ("student_department_id", "semester", "grade")


def refresh_dashboard(star: Star, store: Store) -> Release:
    """Atomically replace the four summary tables and the chart data, so that the charts stay consistent."""
    draft = store.draft()
    write_summaries(star, draft)
    return draft.publish()


def write_summaries(star: Star, draft: Draft) -> None:
    def write_summary(name: str) -> None:
        draft.replace(name, SUMMARIES[name](star))

    run_concurrently(draft.spark, (partial(write_summary, name) for name in SUMMARIES))
    draft.replace(CHART_DATA, _build_chart_data(draft))


def refresh_filter_cube(star: Star, store: Store) -> DataFrame:
    """Rebuild, publish and return the pre-aggregated totals for every filter combination."""
    return store.publish_table(FILTER_CUBE, filter_cube(star))


def get_filter_values(star: Star) -> DataFrame:
    """Return the distinct values of each filter column in the facts, including null."""
    return (
        star.facts("student_department_id")
        .unpivot([], list(FILTERS), "filter_name", "value")
        .distinct()
    )


def summarize_by_department_month(star: Star) -> DataFrame:
    """Aggregate the dashboard measures by student department and month over the facts selected by ``star``."""
    facts = star.facts("student_department_id", "enrollment_month")
    return facts.groupBy(
        "student_department_id", F.expr("enrollment_month AS month")
    ).agg(
        measures.total_enrollments(),
        measures.count_distinct_members(STUDENT),
        measures.count_distinct_members(COURSE),
        measures.avg_credits(),
    )


def filter_cube(star: Star) -> DataFrame:
    """Aggregate all eight filter grouping sets. Flags such as ``all_grades`` distinguish subtotals from null values.

    Each student belongs to one department, so even distinct student counts are additive across departments. Only the
    four per-department grouping sets are computed from the facts; the other four are rolled up from those.
    """
    department_column = "student_department_id"
    grouping_sets = [
        [department_column, "semester", "grade"],
        [department_column, "semester"],
        [department_column, "grade"],
        [department_column],
    ]
    by_department = (
        star.facts(department_column)
        .groupingSets(grouping_sets, *FILTERS)
        .agg(
            F.expr("grouping(semester) = 1 AS all_semesters"),
            F.expr("grouping(grade) = 1 AS all_grades"),
            measures.total_enrollments(),
            measures.count_distinct_members(STUDENT),
            measures.total_credits(),
        )
    )
    rollup_input = by_department.selectExpr(
        f"stack(2, false, {department_column}, true, NULL) AS (all_departments, {department_column})",
        f"* EXCEPT ({department_column})",
    )
    subtotal_flags = ["all_departments", "all_semesters", "all_grades"]
    return sum_by(
        [*subtotal_flags, *FILTERS],
        ["total_enrollments", "unique_students", "total_credits"],
        rollup_input,
    )


def _build_chart_data(release: Release) -> DataFrame:
    """Combine all charts into one (``chart``, ``label``, ``value``) table, reading only the summary tables."""
    departments, courses, months, instructors = (
        release.read(name) for name in SUMMARIES
    )
    band_columns = {name.removesuffix("_count"): name for name in measures.BAND_COUNTS}
    return union_all(
        [
            _unpivot_series(
                charts.department_distribution(departments),
                "department_name",
                department="total_enrollments",
            ),
            _unpivot_series(
                charts.grade_distribution(departments),
                "department_name",
                **band_columns,
            ),
            _unpivot_series(
                charts.monthly_series(months), "month_name", month="total_enrollments"
            ),
            _unpivot_series(
                charts.instructor_ranking(instructors),
                "instructor_name",
                instructor="total_enrollments",
            ),
            _unpivot_series(
                charts.course_success(courses), "course_name", success="success_rate"
            ),
            _unpivot_series(
                _build_headline_metric(departments), "'all'", credits="avg_credits"
            ),
        ]
    )


def _build_headline_metric(departments: DataFrame) -> DataFrame:
    """Return the headline average credits metric, or an empty DataFrame if there are no facts."""
    return charts.headline_avg_credits(
        departments, F.expr("count(*) AS departments")
    ).filter("departments > 0")


def _unpivot_series(rows: DataFrame, label_expr: str, **series: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{chart}', {label_expr}, double({column})" for chart, column in series.items()
    )
    return rows.selectExpr(
        f"stack({len(series)}, {stack_args}) AS (chart, label, value)"
    )
