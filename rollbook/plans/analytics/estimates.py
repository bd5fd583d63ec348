"""Approximate aggregates using sketches: fixed-size, mergeable summaries built in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import PERIOD
from rollbook.functions.dates import Period
from rollbook.model import COURSE
from rollbook.operators.frequent import frequent_values
from rollbook.operators.lookup import join_lookups
from rollbook.plans.analytics.sign_ups import member_lookup

STUDENT_SKETCHES = "monthly_student_sketches"

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def monthly_student_sketches(
    enrollments: DataFrame, courses: DataFrame, period: Period = PERIOD
) -> DataFrame:
    """Build a HyperLogLog sketch of student ids for each teaching department and month."""
    filtered = enrollments.filter(
        F.isnotnull("student_id") & period.contains("enrollment_date")
    )
    enriched = join_lookups(
        filtered,
        member_lookup(
            courses, COURSE, "department_id", where="department_id IS NOT NULL"
        ),
    )
    monthly_groups = enriched.groupBy(
        "department_id", F.expr("trunc(enrollment_date, 'month') AS month")
    )
    # Hash the id first because the sketch ignores empty strings.
    return monthly_groups.agg(
        F.hll_sketch_agg(F.xxhash64("student_id"), _REGISTER_BITS).alias("students")
    )


def unique_students_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per department by month, quarter and year by merging the monthly sketches."""
    period_exprs = "date_format(month, 'yyyy-MM'), year(month) || '-Q' || quarter(month), string(year(month))"
    return (
        sketches.selectExpr(
            "department_id", f"explode(array({period_exprs})) AS period", "students"
        )
        .groupBy("department_id", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("approx_students")
        )
    )


def class_size_quantiles(enrollments: DataFrame) -> DataFrame:
    """Compute each semester's class count, maximum class size and approximate p50, p90 and p99 class sizes."""
    class_keys = ["semester", "course_id", "instructor_id"]
    class_students = enrollments.select(*class_keys, "student_id").dropna().distinct()
    semester_stats = (
        class_students.groupBy(*class_keys)
        .count()
        .groupBy("semester")
        .agg(
            F.expr("count(*) AS classes"),
            F.expr("max(count) AS max_size"),
            F.percentile_approx("count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
    )
    return semester_stats.selectExpr(
        "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
    )


def popular_courses(enrollments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every course with at least ``min_share`` of enrollment rows, duplicates included, and none below half that.

    Avoids shuffling per-course counts. The estimation error is less than ``min_share / 4`` of the total row count.
    """
    filtered = enrollments.filter("course_id IS NOT NULL").selectExpr(
        "true AS everywhere", "course_id"
    )
    frequent_courses = frequent_values(
        filtered, "everywhere", "course_id", 0.75 * min_share
    )
    return frequent_courses.selectExpr("course_id", "estimate AS approx_enrollments")
