"""Predefined academic analytics queries over a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import COURSES, ENROLLMENTS, INSTRUCTORS, STUDENTS
from rollbook.plans.analytics import achievement, estimates, pairing, people, trends
from rollbook.sources.exports import read_tables
from rollbook.sources.store import Store


def student_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's credit-weighted grade point average."""
    return achievement.grade_point_averages(
        *read_tables(spark, folder, ENROLLMENTS, COURSES)
    )


def department_semester_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean and median grade points by student department and semester."""
    return achievement.department_semester_grades(
        *read_tables(spark, folder, ENROLLMENTS, STUDENTS)
    )


def student_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's attempted, earned and cumulative credits by semester."""
    return achievement.credit_progression(
        *read_tables(spark, folder, ENROLLMENTS, COURSES)
    )


def course_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-over-month enrollment change for each course."""
    return trends.course_month_over_month(*read_tables(spark, folder, ENROLLMENTS))


def department_quarter_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare and rank teaching departments by quarterly enrollments."""
    return trends.department_quarters(*read_tables(spark, folder, ENROLLMENTS, COURSES))


def daily_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily enrollments with a 7-day moving average, running total and weekday index."""
    return trends.daily_seasonality(*read_tables(spark, folder, ENROLLMENTS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the students in each monthly cohort who enroll again in later months."""
    return trends.cohort_retention(*read_tables(spark, folder, ENROLLMENTS))


def student_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Count students and enrollments by department, gender and age band."""
    return people.student_demographics(
        *read_tables(spark, folder, STUDENTS, ENROLLMENTS)
    )


def instructor_load_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return student credit hours per instructor and semester, flagged at twice the department's median or more."""
    return people.instructor_load_balance(
        *read_tables(spark, folder, ENROLLMENTS, COURSES, INSTRUCTORS)
    )


def course_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the course pairs that at least five students take in the same semester."""
    return pairing.course_pairs(*read_tables(spark, folder, ENROLLMENTS))


def approx_unique_students(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per department and month, then use the sketches to estimate distinct students per period."""
    sketches = estimates.monthly_student_sketches(
        *read_tables(spark, folder, ENROLLMENTS, COURSES)
    )
    stored_sketches = Store.scratch(spark, "sketches").publish_table(
        estimates.STUDENT_SKETCHES, sketches
    )
    return estimates.unique_students_by_period(stored_sketches)


def approx_class_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate class size quantiles per semester."""
    return estimates.class_size_quantiles(*read_tables(spark, folder, ENROLLMENTS))


def approx_popular_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courses that account for at least 0.2% of all enrollments, with estimated counts."""
    return estimates.popular_courses(*read_tables(spark, folder, ENROLLMENTS))
