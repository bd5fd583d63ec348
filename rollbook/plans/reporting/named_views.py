"""Temporary views that expose a single release's tables and eight reporting views to Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import COURSE, INSTRUCTOR, STUDENT, Dimension
from rollbook.operators.lookup import Lookup, join_lookups_with_aqe
from rollbook.operators.versions import current_rows
from rollbook.plans.reporting import views
from rollbook.plans.reporting.star import PublishedStar
from rollbook.sources.store import Release


class _SqlStar(PublishedStar):
    """Star schema with lazy joins, since defining a view must not read data or block predicate pushdown."""

    def join(self, df: DataFrame, *lookups: Lookup) -> DataFrame:
        return join_lookups_with_aqe(df, *lookups)


def _get_current_dimension(dimension: Dimension, star: PublishedStar) -> DataFrame:
    return current_rows(star.dimension(dimension), dimension)


VIEWS: dict[str, Callable[[PublishedStar], DataFrame]] = {
    "vw_current_students": partial(_get_current_dimension, STUDENT),
    "vw_current_courses": partial(_get_current_dimension, COURSE),
    "vw_current_instructors": partial(_get_current_dimension, INSTRUCTOR),
    "vw_enrollment_fact": views.enrollment_fact,
    "vw_department_summary": views.department_summary,
    "vw_course_performance": views.course_performance,
    "vw_monthly_trends": views.monthly_trends,
    "vw_instructor_workload": views.instructor_workload,
}


def register_views(release: Release) -> None:
    """Register the release's tables and reporting views as temporary views, replacing those of an earlier release."""
    for name in release.tables:
        # Add a projection to make the view read-only: Spark allows INSERT into a view over a plain file scan.
        release.read(name).select("*").createOrReplaceTempView(name)
    star = _SqlStar(release)
    for name, build_view in VIEWS.items():
        build_view(star).createOrReplaceTempView(name)


def count_view_rows(spark: SparkSession) -> DataFrame:
    """Count the rows in each registered reporting view to verify that it can be queried."""
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in VIEWS
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def run_sql(
    release: Release, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query against the release, binding ``:name`` placeholders from ``parameters``.

    The SQL is wrapped in parentheses so that an accidental INSERT or DROP fails to parse.
    """
    register_views(release)
    return release.spark.sql(
        f"(\n{query.strip().removesuffix(';')}\n)", dict(parameters or {})
    )
