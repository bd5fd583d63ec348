"""Predefined view, chart and report queries over a directory of source exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.defaults import RUN_TIME
from rollbook.model import ENROLLMENTS
from rollbook.plans.loading.warehouse import load_warehouse
from rollbook.plans.reporting import (
    charts,
    dashboard,
    export,
    named_views,
    reports,
    views,
)
from rollbook.plans.reporting.star import LiveStar, Selection
from rollbook.sources.csv_files import read_csv
from rollbook.sources.exports import Exports
from rollbook.sources.store import Release, Store

# Quarterly enrollment counts by student department, including enrollments in other departments' courses.
CROSS_DEPARTMENT_QUERY = """
    SELECT d.department_id,
           d.department_name,
           f.enrollment_quarter,
           count(*) AS total_enrollments,
           count(*) FILTER (WHERE c.department_id <> d.department_id) AS enrollments_elsewhere,
           count(*) FILTER (WHERE f.is_weekend) AS weekend_enrollments
    FROM vw_enrollment_fact AS f
    JOIN vw_current_courses AS c ON c.course_id = f.course_id
    JOIN dim_departments AS d ON d.department_id = f.student_department_id
    GROUP BY ALL
    ORDER BY d.department_id, f.enrollment_quarter
"""


def enrollment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return all fact rows, denormalized with student, course, instructor and calendar attributes."""
    return views.enrollment_fact(_build_star(spark, folder))


def department_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize enrollments, students, courses, credits and grade bands by student department."""
    return views.department_summary(_build_star(spark, folder))


def course_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize enrollments, students, instructors, credits and grade bands by course."""
    return views.course_performance(_build_star(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize enrollments, students, courses and credits by month."""
    return views.monthly_trends(_build_star(spark, folder))


def instructor_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize enrollments, courses and students by instructor."""
    return views.instructor_workload(_build_star(spark, folder))


def department_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for enrollments by department name."""
    return charts.department_distribution(department_summary(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for enrollments by month."""
    return charts.monthly_series(monthly_trends(spark, folder))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for grade bands by department name."""
    return charts.grade_distribution(department_summary(spark, folder))


def instructor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data ranking instructor names by enrollment count."""
    return charts.instructor_ranking(instructor_workload(spark, folder))


def course_success_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for average success rate by course name."""
    return charts.course_success(course_performance(spark, folder))


def average_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average credits KPI (an average of department averages) and the average per enrollment."""
    return reports.average_credits(_build_star(spark, folder))


def grade_a_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return enrollment and student counts, average credits and percentage of A grades by department."""
    return reports.grade_a_share(_build_star(spark, folder))


def workload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instructor's workload and department name."""
    return reports.workload_report(_build_star(spark, folder))


def course_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enrollment count and percentage of A grades for each course."""
    return reports.course_success_rate(_build_star(spark, folder))


def top_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five courses by enrollment count."""
    return reports.top_courses(_build_star(spark, folder))


def department_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Count each department's enrollments by role: student, course and instructor department."""
    return reports.enrollments_by_department_role(_build_star(spark, folder))


def fact_sample(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary fact rows for a spot check."""
    return (
        _build_star(spark, folder)
        .fact_rows()
        .selectExpr(*ENROLLMENTS.columns, "date_sk", "credits")
        .limit(count)
    )


def filter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for the department, semester and grade filters."""
    return dashboard.get_filter_values(_build_star(spark, folder))


def dashboard_filter(
    spark: SparkSession,
    folder: str,
    departments: Sequence[str] | None = ("DEP-01", "DEP-02", "DEP-05"),
    semester: str | None = "2026 Spring",
    grade: str | None = "B",
) -> DataFrame:
    """Return the filtered dashboard measures by department and month. Pass None to disable a filter."""
    star = LiveStar.of(
        Exports(spark, folder), selection=Selection(departments, semester, grade)
    )
    return dashboard.summarize_by_department_month(star)


def enrollment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the aggregates for every combination of the three filters."""
    return dashboard.refresh_filter_cube(
        _build_star(spark, folder), Store.scratch(spark, "dashboard")
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four summaries and all charts from a single fact snapshot, and return the chart data."""
    star = _build_star(spark, folder).pinned(*views.SUMMARY_ATTRIBUTES)
    return dashboard.refresh_dashboard(star, Store.scratch(spark, "dashboard")).read(
        dashboard.CHART_DATA
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the course chart's source rows to CSV, then read the files back and return the result."""
    chart_df = reports.course_chart_rows(_build_star(spark, folder))
    return read_csv(
        spark,
        export.export_csv(chart_df, Store.scratch(spark, "exports"), "course_chart"),
        chart_df.schema,
    )


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, register its tables and views in the session, and return the row count of each view."""
    named_views.register_views(_load_scratch_warehouse(spark, folder))
    return named_views.count_view_rows(spark)


def adhoc_sql(
    spark: SparkSession, folder: str, query: str = CROSS_DEPARTMENT_QUERY
) -> DataFrame:
    """Load a warehouse and run an ad hoc SQL query against its tables and views."""
    return named_views.run_sql(_load_scratch_warehouse(spark, folder), query)


def _build_star(spark: SparkSession, folder: str) -> LiveStar:
    return LiveStar.of(Exports(spark, folder))


def _load_scratch_warehouse(spark: SparkSession, folder: str) -> Release:
    return load_warehouse(
        Exports(spark, folder), Store.scratch(spark, "warehouse"), RUN_TIME
    )
