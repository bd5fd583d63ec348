"""Check physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from rollbook.plans.analytics import queries as analytics
from rollbook.plans.history import queries as history
from rollbook.plans.reporting import queries as reporting
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda query: get_executed_plan(query(session, str(data_dir / "sf0.001")))


def find_enrollment_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "enrollments.parquet" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        reporting.enrollment_fact,
        reporting.department_summary,
        reporting.department_hop,
        history.credit_restatement,
        history.transcript_lines,
        analytics.course_month_over_month,
        analytics.department_quarter_comparison,
        analytics.daily_seasonality,
        analytics.cohort_retention,
    ],
)
def test_reports_scan_enrollments_once_and_preserve_parallelism(plan_of, query):
    plan = plan_of(query)
    assert len(find_enrollment_scans(plan)) == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_chart_query_prunes_unused_columns_and_aggregates(plan_of):
    plan = plan_of(reporting.department_distribution)
    read_schema = find_enrollment_scans(plan)[0].partition("ReadSchema")[2]
    assert (
        "student_id" in read_schema
        and "grade" not in read_schema
        and "semester" not in read_schema
    )
    assert "Expand" not in plan


def test_dashboard_and_period_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = find_enrollment_scans(plan_of(reporting.dashboard_filter))[
        0
    ].partition("PushedFilters")[2]
    assert (
        "EqualTo(semester,2026 Spring)" in pushed_filters
        and "EqualTo(grade,B)" in pushed_filters
    )
    assert "LessThanOrEqual(enrollment_date,2026-12-31)" in pushed_filters


def test_top_courses_are_ranked_before_any_distinct_count(plan_of):
    _, summary_plan, ranking_plan = plan_of(reporting.top_courses).split(
        "TakeOrderedAndProject", 2
    )
    assert "Expand" in summary_plan and "LeftSemi" in summary_plan
    assert "Expand" not in ranking_plan
