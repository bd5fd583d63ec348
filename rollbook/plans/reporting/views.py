"""The denormalized fact view and the four summary views.

"Department" means the student's in the department summary, the course's in course performance and the instructor's
in instructor workload. Rows with no matching department are excluded from that summary. Each summary aggregates on
a narrow key first, then joins names to the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.model import COURSE, DEPARTMENT, INSTRUCTOR, STUDENT
from rollbook.plans.reporting import measures
from rollbook.plans.reporting.measures import BAND_COUNTS
from rollbook.plans.reporting.star import LiveStar, PublishedStar, Star

FLAT_COLUMNS = (
    "enrollment_sk",
    "enrollment_id",
    "student_id",
    "first_name",
    "last_name",
    "gender",
    "student_department_id",
    "course_id",
    "course_name",
    "course_credits",
    "instructor_id",
    "instructor_name",
    "date_sk",
    "enrollment_date",
    "enrollment_year",
    "enrollment_month",
    "enrollment_quarter",
    "enrollment_day",
    "is_weekend",
    "enrollment_month_name",
    "semester",
    "grade",
    "enrollment_credits",
    "created_at",
)

_MONTH_COLUMNS = {
    f"enrollment_{part}": part for part in ("year", "month", "month_name", "quarter")
}
_SUMMARY_MEASURES = (
    "total_enrollments",
    "unique_students",
    "unique_courses",
    "avg_credits",
)

# All dimension attributes required by the four summaries.
SUMMARY_ATTRIBUTES = ("student_department_id", *_MONTH_COLUMNS)


def enrollment_fact(star: PublishedStar | LiveStar) -> DataFrame:
    """Return fact rows denormalized with student, course, instructor and calendar attributes."""
    return (
        star.fact_rows(*FLAT_COLUMNS)
        .withColumnRenamed("credits", "enrollment_credits")
        .selectExpr(*FLAT_COLUMNS)
    )


def department_summary(star: Star) -> DataFrame:
    """Summarize enrollments, students, courses, average credits and grade bands by student department.

    Rows are sorted by enrollment count, descending.
    """
    totals_df = star.totals(
        _facts_by_student_department(star),
        ["department_id"],
        measures.total_enrollments(),
        measures.count_distinct_members(COURSE),
        measures.avg_credits(),
        *measures.band_counts(),
    )
    summary_df = _join_departments(
        star, totals_df.select("department_id", *_SUMMARY_MEASURES, *BAND_COUNTS)
    )
    return sort_by_measure_desc(summary_df, "total_enrollments", "department_id")


def course_performance(star: Star) -> DataFrame:
    """Summarize enrollments, students, instructors, credits, grade bands and enrollment date range by course.

    Rows are sorted by enrollment count, descending.
    """
    summary_df = course_measures(star).selectExpr(
        "course_id",
        "course_name",
        "department_id AS course_department_id",
        "total_enrollments",
        "unique_students",
        "unique_instructors",
        "avg_credits",
        *BAND_COUNTS,
        "first_enrollment",
        "last_enrollment",
    )
    return sort_by_measure_desc(summary_df, "total_enrollments", "course_id")


def monthly_trends(star: Star) -> DataFrame:
    """Summarize enrollments, students, courses and average credits for each month with facts, in date order."""
    facts_df = star.facts(*_MONTH_COLUMNS).withColumnsRenamed(_MONTH_COLUMNS)
    month_cols = list(_MONTH_COLUMNS.values())
    summary_df = star.totals(
        facts_df,
        month_cols,
        measures.total_enrollments(),
        measures.count_distinct_members(COURSE),
        measures.avg_credits(),
    )
    return summary_df.select(*month_cols, *_SUMMARY_MEASURES).orderBy("year", "month")


def instructor_workload(star: Star) -> DataFrame:
    """Summarize enrollments, courses, students and enrollment date range by instructor.

    Rows are sorted by enrollment count, descending.
    """
    summary_df = instructor_measures(star).selectExpr(
        "instructor_id",
        "instructor_name",
        "department_id AS instructor_department_id",
        "total_enrollments",
        "unique_courses",
        "unique_students",
        "first_enrollment",
        "last_enrollment",
    )
    return sort_by_measure_desc(summary_df, "total_enrollments", "instructor_id")


def aggregate_by_student_department(star: Star, *aggregates: Column) -> DataFrame:
    """Return the ID, name and given aggregates for each known department whose students have facts."""
    return _join_departments(
        star,
        _facts_by_student_department(star).groupBy("department_id").agg(*aggregates),
    )


def course_measures(star: Star) -> DataFrame:
    """Return all course measures joined to course attributes. Spark prunes measures that a report does not select."""
    totals_df = star.totals(
        star.facts(),
        [COURSE.surrogate_key],
        measures.total_enrollments(),
        measures.count_distinct_members(INSTRUCTOR),
        measures.avg_credits(),
        *measures.band_counts(),
        *measures.enrollment_date_range(),
    )
    return totals_df.join(star.with_department(COURSE), COURSE.surrogate_key)


def instructor_measures(star: Star) -> DataFrame:
    """Return all instructor measures joined to instructor attributes."""
    totals_df = star.totals(
        star.facts(),
        [INSTRUCTOR.surrogate_key],
        measures.total_enrollments(),
        measures.count_distinct_members(COURSE),
        *measures.enrollment_date_range(),
    )
    return totals_df.join(star.with_department(INSTRUCTOR), INSTRUCTOR.surrogate_key)


def sort_by_measure_desc(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by a measure, descending, using ``key`` as a tiebreaker so the order is deterministic."""
    return df.orderBy(F.desc_nulls_first(measure), F.asc_nulls_last(key))


def _facts_by_student_department(star: Star) -> DataFrame:
    return star.facts("student_department_id").withColumnRenamed(
        "student_department_id", "department_id"
    )


def _join_departments(star: Star, totals_df: DataFrame) -> DataFrame:
    return (
        star.dimension(DEPARTMENT)
        .selectExpr("department_id", "department_name")
        .join(totals_df, "department_id")
    )
