"""End-to-end tests from CSV exports to the dashboard, using a dataset with known expected results."""

import csv
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, ParseException

from rollbook.plans.loading.warehouse import load_warehouse, publish_to_metastore
from rollbook.plans.quality import audits
from rollbook.plans.reporting import charts, dashboard, named_views, reports, views
from rollbook.plans.reporting.star import LiveStar, PublishedStar, Selection
from rollbook.sources.exports import Exports
from rollbook.sources.store import Store
from tests.campus import make_regular_campus
from tests.support import collect_multiset, get_executed_plan


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("campus")
    for table, rows in make_regular_campus().items():
        with open(export_dir / f"{table.name}.csv", "w", newline="") as file:
            # Columns are matched by position, so the header names do not matter.
            csv.writer(file).writerows(
                [[name.title() for name in table.columns], *rows]
            )
    return Exports(spark, str(export_dir), "csv")


@pytest.fixture(scope="module")
def release(spark, exports, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    return load_warehouse(exports, store, datetime(2026, 7, 1), strict=True)


@pytest.fixture(params=["published", "live"])
def star_of(request, exports, release):
    if request.param == "published":
        return lambda **filters: PublishedStar(release, Selection(**filters))
    return lambda **filters: LiveStar.of(exports, selection=Selection(**filters))


def collect_rows(df, *columns):
    """Collect the given columns as tuples, preserving row order and converting decimals to strings."""
    rows = ([row[name] for name in columns] for row in df.collect())
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def test_table_row_counts(release):
    assert dict(
        collect_rows(audits.count_table_rows(release), "table_name", "current_rows")
    ) == {
        "dim_departments": 5,
        "dim_courses": 12,
        "dim_instructors": 8,
        "dim_students": 100,
        "dim_date": 365,
        "fact_enrollments": 300,
    }
    assert audits.broken_keys(release).isEmpty()


def test_department_summary(star_of):
    summary_df = views.department_summary(star_of()).drop("department_name")
    assert collect_rows(summary_df, *summary_df.columns) == [
        ("D01", 60, 20, 3, "3.00", 23, 23, 14),
        ("D02", 60, 20, 3, "3.67", 23, 22, 15),
        ("D03", 60, 20, 2, "3.00", 22, 23, 15),
        ("D04", 60, 20, 2, "3.00", 23, 22, 15),
        ("D05", 60, 20, 2, "3.00", 22, 23, 15),
    ]


def test_monthly_trends_are_sorted_chronologically(star_of):
    columns = (
        "month_name",
        "total_enrollments",
        "unique_students",
        "unique_courses",
        "avg_credits",
    )
    assert collect_rows(views.monthly_trends(star_of()), *columns) == [
        ("January", 44, 44, 12, "3.16"),
        ("February", 56, 56, 12, "3.11"),
        ("March", 62, 62, 12, "3.16"),
        ("April", 60, 60, 12, "3.13"),
        ("May", 60, 60, 12, "3.12"),
        ("June", 18, 18, 12, "3.11"),
    ]


def test_instructor_workload_is_sorted_by_enrollments_descending(star_of):
    columns = (
        "instructor_id",
        "total_enrollments",
        "unique_courses",
        "unique_students",
    )
    assert collect_rows(views.instructor_workload(star_of()), *columns) == [
        ("I004", 60, 2, 20),
        ("I005", 60, 2, 20),
        ("I001", 30, 3, 10),
        ("I002", 30, 3, 10),
        ("I003", 30, 1, 10),
        ("I006", 30, 3, 10),
        ("I007", 30, 3, 10),
        ("I008", 30, 1, 10),
    ]


def test_top_courses_break_six_way_tie_by_course_id(star_of):
    columns = (
        "course_id",
        "total_enrollments",
        "unique_students",
        "unique_instructors",
        "avg_credits",
    )
    expected = [
        (course, 30, 10, 1, "3.00")
        for course in ("C004", "C006", "C007", "C009", "C011")
    ]
    assert collect_rows(reports.top_courses(star_of()), *columns) == expected


def test_percentages_and_average_credits(release):
    star = PublishedStar(release)
    grade_a_shares = dict(
        collect_rows(reports.grade_a_share(star), "department_id", "grade_a_pct")
    )
    assert grade_a_shares == {
        "D01": "38.33",
        "D02": "38.33",
        "D03": "36.67",
        "D04": "38.33",
        "D05": "36.67",
    }
    success_rates = dict(
        collect_rows(reports.course_success_rate(star), "course_id", "success_rate")
    )
    assert [success_rates[course] for course in ("C006", "C007", "C004", "C001")] == [
        "50.00",
        "50.00",
        "46.67",
        "45.00",
    ]
    assert tuple(reports.average_credits(star).first()) == pytest.approx(
        (3.134, 940 / 300)
    )


def test_charts_are_sorted(release):
    star = PublishedStar(release)
    assert collect_rows(charts.monthly_series(views.monthly_trends(star)), "month") == [
        (month,) for month in range(1, 7)
    ]
    totals = collect_rows(
        charts.instructor_ranking(views.instructor_workload(star)), "total_enrollments"
    )
    success_rates = collect_rows(
        charts.course_success(views.course_performance(star)), "success_rate"
    )
    assert totals == sorted(totals, reverse=True)
    assert success_rates == sorted(success_rates, reverse=True)


def test_dashboard_filters_apply_to_every_summary(star_of, store):
    dashboard_release = dashboard.refresh_dashboard(
        star_of(semester="Semester 2"), store
    )
    for name in dashboard.SUMMARIES:
        assert collect_multiset(
            dashboard_release.read(name), "sum(total_enrollments)"
        ) == {(18,): 1}


@pytest.mark.parametrize(
    ("filters", "facts"),
    [
        ({"student_departments": ["D01", "D03"]}, 120),
        ({"student_departments": []}, 0),
        ({"grade": "A+"}, 37),
    ],
)
def test_each_filter_applies_independently(star_of, filters, facts):
    assert star_of(**filters).fact_rows().count() == facts


def test_run_sql_binds_parameters_and_preserves_row_order(release):
    query = """
        WITH chosen AS (SELECT * FROM vw_monthly_trends WHERE quarter = :quarter)
        SELECT month_name FROM chosen ORDER BY total_enrollments DESC;
    """
    result_df = named_views.run_sql(release, query, {"quarter": 1})
    assert collect_rows(result_df, "month_name") == [
        ("March",),
        ("February",),
        ("January",),
    ]


def test_sql_filters_are_pushed_down_to_fact_scan(release):
    result_df = named_views.run_sql(
        release, "SELECT student_id FROM vw_enrollment_fact WHERE grade = 'B'"
    )
    assert "EqualTo(grade,B)" in get_executed_plan(result_df)


def test_metastore_exposes_same_views_to_other_sessions(spark, release, store):
    for _ in range(2):
        publish_to_metastore(release.store, "campus")
    dashboard.refresh_dashboard(PublishedStar(release, Selection(grade="B")), store)
    other_session = spark.newSession()
    for name, view in named_views.VIEWS.items():
        expected_df = view(PublishedStar(release))
        actual_df = other_session.table(f"campus.{name}")
        assert (actual_df.dtypes, collect_multiset(actual_df)) == (
            expected_df.dtypes,
            collect_multiset(expected_df),
        )
    assert other_session.table("campus.rejected_enrollments").isEmpty()


def test_sql_cannot_modify_warehouse(spark, release):
    overwrite_sql = "INSERT OVERWRITE stg_departments VALUES ('D99', 'Intruder')"
    with pytest.raises(ParseException):
        named_views.run_sql(release, overwrite_sql)
    with pytest.raises(AnalysisException):
        spark.sql(overwrite_sql)
    assert release.read("stg_departments").count() == 5
