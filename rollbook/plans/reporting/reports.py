"""Tabular reports built on the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import percentage
from rollbook.model import COURSE, DEPARTMENT
from rollbook.plans.reporting import charts, measures, views
from rollbook.plans.reporting.star import Star


def grade_a_share(star: Star) -> DataFrame:
    """Return enrollment and student counts, average credits and percentage of A grades by department."""
    return views.department_summary(star).select(
        "department_id",
        "department_name",
        "total_enrollments",
        "unique_students",
        "avg_credits",
        percentage("grade_a_count", "total_enrollments").alias("grade_a_pct"),
    )


def workload_report(star: Star) -> DataFrame:
    """Return each instructor's department name and enrollment, course and student counts."""
    return views.instructor_measures(star).selectExpr(
        "instructor_id",
        "instructor_name",
        "department_name",
        "total_enrollments",
        "unique_courses",
        "unique_students",
    )


def course_success_rate(star: Star) -> DataFrame:
    """Return each course's percentage of A grades. The denominator includes ungraded enrollments."""
    return views.course_measures(star).select(
        "course_id",
        "course_name",
        "department_name",
        "total_enrollments",
        percentage("grade_a_count", "total_enrollments").alias("success_rate"),
    )


def course_chart_rows(star: Star) -> DataFrame:
    """Return the counts used to compute the course chart's success rates."""
    return views.course_measures(star).selectExpr(
        "course_id", "course_name", "credits", "total_enrollments", "grade_a_count"
    )


def top_courses(star: Star, limit: int = 5) -> DataFrame:
    """Return the top courses by enrollment count, breaking ties by ascending course ID.

    Ranking needs only enrollment counts, so only the top courses' facts are shuffled for the distinct counts.
    """
    ranked_df = views.sort_by_measure_desc(
        views.course_measures(star), "total_enrollments", "course_id"
    )
    top_courses_df = views.course_performance(star.leading(COURSE, ranked_df, limit))
    return top_courses_df.limit(limit).drop(
        *measures.BAND_COUNTS, "first_enrollment", "last_enrollment"
    )


def average_credits(star: Star) -> DataFrame:
    """Return the dashboard's average credits KPI and the enrollment-weighted average."""
    department_credits_df = views.aggregate_by_student_department(
        star,
        measures.avg_credits(),
        measures.total_credits(),
        measures.credited_enrollments(),
    )
    weighted_avg = F.expr(
        "try_divide(sum(total_credits), sum(credited_enrollments)) AS weighted_avg_credits"
    )
    return charts.headline_avg_credits(department_credits_df, weighted_avg)


def enrollments_by_department_role(star: Star) -> DataFrame:
    """Count each department's enrollments by role: student, course, instructor, and all three (internal)."""
    student_col, course_col, instructor_col = (
        f"{role}_department_id" for role in ("student", "course", "instructor")
    )
    count_cols = [
        f"{role}_enrollments"
        for role in ("student", "course", "instructor", "internal")
    ]
    unpivoted_df = star.facts(student_col, course_col, instructor_col).selectExpr(
        f"""stack(3,
            {student_col}, weight, 0L, 0L, if({student_col} = {course_col} AND {student_col} = {instructor_col}, weight, 0L),
            {course_col}, 0L, weight, 0L, 0L,
            {instructor_col}, 0L, 0L, weight, 0L
        ) AS (department_id, {", ".join(count_cols)})"""
    )
    totals_df = unpivoted_df.groupBy("department_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols)
    )
    departments_df = star.dimension(DEPARTMENT).selectExpr(
        "department_id", "department_name"
    )
    return departments_df.join(totals_df, "department_id", "left").fillna(0, count_cols)
