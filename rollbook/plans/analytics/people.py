"""Student demographics and instructor workload reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import YEAR
from rollbook.model import COURSE, INSTRUCTOR, STUDENT
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.screening import members
from rollbook.plans.analytics.sign_ups import member_lookup, sign_ups
from rollbook.sources.scratch import materialize

# Minimum age of each band, in descending order.
AGE_BANDS = {"35_plus": 35, "25_34": 25, "20_24": 20, "under_20": 0}


def student_demographics(
    students: DataFrame, enrollments: DataFrame, year: int = YEAR
) -> DataFrame:
    """Count students and enrollments by department, gender and age band, using the age reached in ``year``."""
    distinct_enrollments = sign_ups(enrollments.filter("student_id IS NOT NULL"))
    enrollment_counts = distinct_enrollments.groupBy("student_id").agg(
        F.expr("count(*) AS enrollments")
    )
    when_clauses = " ".join(
        f"WHEN {year} - year(dob) >= {min_age} THEN '{band}'"
        for band, min_age in AGE_BANDS.items()
    )
    return (
        members(students, STUDENT)
        .join(enrollment_counts, "student_id", "left")
        .groupBy(
            "department_id",
            "gender",
            F.expr(f"CASE {when_clauses} ELSE 'unknown' END AS age_band"),
        )
        .agg(
            F.expr("count(*) AS total_students"),
            F.expr("count(enrollments) AS enrolled_students"),
            F.expr("coalesce(sum(enrollments), 0) AS total_enrollments"),
        )
    )


def instructor_load_balance(
    enrollments: DataFrame,
    courses: DataFrame,
    instructors: DataFrame,
    overload_factor: float = 2.0,
) -> DataFrame:
    """Sum student credit hours per instructor and semester, and flag overloaded instructors.

    A load is flagged when it reaches ``overload_factor`` times the department's median. The median is exact and needs
    one counter per distinct load. Since n distinct loads require at least n(n-1)/2 credit hours, the aggregation
    state stays small even if one department has most instructors.
    """
    valid_enrollments = enrollments.dropna(subset=["instructor_id", "semester"])
    credit_hours = (
        sign_ups(
            valid_enrollments,
            member_lookup(courses, COURSE, "greatest(credits, 0) AS credits"),
        )
        .groupBy("instructor_id", "semester")
        .agg(F.expr("sum(credits) AS credit_hours"))
    )
    instructor_departments = members(instructors, INSTRUCTOR).select(
        "instructor_id", "department_id"
    )
    workloads = materialize(
        credit_hours.join(instructor_departments, "instructor_id"), "teaching-loads"
    )
    workloads = workloads.withColumn("peers", F.struct("department_id", "semester"))
    medians = workloads.groupBy("peers").agg(
        F.expr("median(credit_hours) AS department_median")
    )
    return join_lookups(workloads, Lookup(medians, "peers")).selectExpr(
        "instructor_id",
        "semester",
        "department_id",
        "credit_hours",
        "department_median",
        f"credit_hours > 0 AND credit_hours >= {overload_factor}D * department_median AS is_overloaded",
    )
