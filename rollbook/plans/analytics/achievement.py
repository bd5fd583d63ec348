"""Grades and credits by student and by department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.grades import grade_tenths, is_passing
from rollbook.model import COURSE, STUDENT
from rollbook.plans.analytics.sign_ups import member_lookup, sign_ups


def grade_point_averages(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute each student's credit-weighted GPA over graded enrollments in credit-bearing courses."""
    graded = enrollments.filter(F.isnotnull("student_id") & grade_tenths().isNotNull())
    enriched = sign_ups(
        graded,
        member_lookup(
            courses, COURSE, "bigint(credits) AS credits", where="credits > 0"
        ),
    )
    return enriched.groupBy("student_id").agg(
        F.expr("count(*) AS graded_enrollments"),
        F.expr("sum(credits) AS graded_credits"),
        (F.sum(grade_tenths() * F.col("credits")) / F.expr("10 * sum(credits)")).alias(
            "gpa"
        ),
    )


def department_semester_grades(
    enrollments: DataFrame, students: DataFrame
) -> DataFrame:
    """Compute mean and median grade points by student department and semester.

    The median is exact but cheap: Spark keeps one counter per distinct value, and the grade scale has only ten.
    """
    enriched = sign_ups(enrollments, member_lookup(students, STUDENT, "department_id"))
    return (
        enriched.withColumn("tenths", grade_tenths())
        .groupBy("department_id", "semester")
        .agg(
            F.expr("count(*) AS total_enrollments"),
            F.expr("count(tenths) AS graded_enrollments"),
            F.expr("avg(tenths) / 10 AS mean_points"),
            F.expr("median(tenths) / 10 AS median_points"),
        )
    )


def credit_progression(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute attempted, earned and cumulative credits per student and semester, in order of first enrollment."""
    valid_enrollments = enrollments.dropna(
        subset=["student_id", "semester", "enrollment_date"]
    )
    enriched = sign_ups(
        valid_enrollments,
        member_lookup(courses, COURSE, "greatest(credits, 0) AS credits"),
    )
    term_credits = enriched.groupBy("student_id", "semester").agg(
        F.expr("min(enrollment_date) AS begun_on"),
        F.expr("sum(credits) AS attempted_credits"),
        F.sum(F.when(is_passing(), F.col("credits")).otherwise(0)).alias(
            "earned_credits"
        ),
    )
    cumulative_window = "OVER (PARTITION BY student_id ORDER BY begun_on, semester ROWS UNBOUNDED PRECEDING)"
    return term_credits.selectExpr(
        "student_id",
        "semester",
        f"row_number() {cumulative_window} AS term_no",
        "attempted_credits",
        "earned_credits",
        f"sum(earned_credits) {cumulative_window} AS cumulative_credits",
    )
