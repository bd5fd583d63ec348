"""Check that approximate queries stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from rollbook.definitions import with_common_ctes
from rollbook.model import COURSES, ENROLLMENTS
from rollbook.plans.analytics import estimates, queries
from rollbook.plans.reporting.queries import fact_sample
from tests.awkward import generate_edge_case_exports
from tests.support import (
    collect_multiset,
    make_df,
    run_duckdb_query,
    to_tuples,
    write_exports,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_exports(seed=8)
    )


def exactly(export_dir, query):
    return to_tuples(run_duckdb_query(export_dir, with_common_ctes(query)))


def test_approx_unique_students_are_within_five_percent(spark, folder):
    query = """
        SELECT department_id, period, count(DISTINCT student_id)
        FROM enrollments JOIN member_courses USING (course_id),
             unnest([strftime(enrollment_date, '%Y-%m'), '2026-Q' || quarter(enrollment_date), '2026']) periods(period)
        WHERE student_id IS NOT NULL AND department_id IS NOT NULL AND year(enrollment_date) = 2026
        GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in exactly(folder, query)}
    approx_counts = {
        row[:2]: row[2]
        for row in queries.approx_unique_students(spark, folder).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_monthly_sketches_merge_without_double_counting(spark):
    enrollments_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS student_id",
        "'C1' AS course_id",
        "make_date(2026, 1 + id % 3, 1) AS enrollment_date",
    )
    sketches_df = estimates.monthly_student_sketches(
        enrollments_df, make_df(spark, COURSES, [("C1", "Course", 3, "D1")])
    )
    approx_counts = [
        row.approx_students
        for row in estimates.unique_students_by_period(sketches_df).collect()
    ]
    assert approx_counts == pytest.approx([200_000] * 5, rel=0.03)


def test_class_size_quantile_rank_error_is_within_half_percent(spark, folder):
    query = """
        SELECT semester, count(DISTINCT student_id) FROM enrollments
        WHERE semester || course_id || instructor_id || student_id IS NOT NULL
        GROUP BY semester, course_id, instructor_id
    """
    sizes_by_semester = defaultdict(list)
    for semester, size in exactly(folder, query):
        sizes_by_semester[semester].append(size)
    rows = queries.approx_class_size_quantiles(spark, folder).collect()
    assert sorted(row.semester for row in rows) == sorted(sizes_by_semester)
    for row in rows:
        sizes = sizes_by_semester[row.semester]
        assert (row.classes, row.max_size) == (len(sizes), max(sizes))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in sizes
            assert sum(size < estimate for size in sizes) <= (quantile + 0.005) * len(
                sizes
            )
            assert sum(size <= estimate for size in sizes) >= (quantile - 0.005) * len(
                sizes
            )


def assert_popularity_within_tolerance(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        course for course, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    assert all(exact_counts[course] >= 0.001 * total for course in approx_counts)
    assert all(
        abs(estimate - exact_counts[course]) <= 0.0005 * total
        for course, estimate in approx_counts.items()
    )


def test_approx_popular_courses_are_within_tolerance(spark, folder):
    exact_counts = dict(
        exactly(
            folder,
            "SELECT course_id, count(*) FROM enrollments WHERE course_id IS NOT NULL GROUP BY 1",
        )
    )
    assert_popularity_within_tolerance(
        dict(queries.approx_popular_courses(spark, folder).collect()), exact_counts
    )


def test_popular_courses_when_cardinality_far_exceeds_sketch_size(spark):
    course_expr = "CASE id % 10 WHEN 0 THEN -(id div 10 % 50) WHEN 1 THEN -100 - id div 10 % 101 ELSE id END"
    enrollments_df = spark.range(400_000, numPartitions=6).selectExpr(
        f"string({course_expr}) AS course_id"
    )
    approx_counts = dict(estimates.popular_courses(enrollments_df).collect())
    assert len(approx_counts) == 50
    assert_popularity_within_tolerance(
        approx_counts, Counter(enrollments_df.toArrow()["course_id"].to_pylist())
    )


def test_fact_sample_returns_five_fact_rows(spark, folder):
    facts = Counter(
        exactly(
            folder,
            f"SELECT {', '.join(ENROLLMENTS.columns)}, date_sk, credits FROM facts",
        )
    )
    sample = collect_multiset(fact_sample(spark, folder))
    assert sample.total() == 5
    assert sample <= facts
