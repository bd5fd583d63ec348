"""Daily, monthly and quarterly enrollment trends within a year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import YEAR
from rollbook.functions.dates import MONTHS, QUARTERS, Period
from rollbook.model import COURSE
from rollbook.operators.calendar import build_calendar
from rollbook.operators.periods import gap_free_series
from rollbook.operators.rows import sum_by
from rollbook.plans.analytics.sign_ups import member_lookup, sign_ups


def course_month_over_month(enrollments: DataFrame, year: int = YEAR) -> DataFrame:
    """Return twelve rows per course with monthly enrollments and their absolute and percent month-over-month change."""
    distinct_enrollments = sign_ups(
        _filter_to_year(enrollments, year).filter("course_id IS NOT NULL")
    )
    increments = distinct_enrollments.selectExpr(
        "course_id", "month(enrollment_date) AS month", "1 AS total_enrollments"
    )
    return gap_free_series(
        increments, "course_id", "month", MONTHS, ["total_enrollments"]
    ).selectExpr(
        "* EXCEPT (previous)",
        "total_enrollments - previous AS delta",
        "try_divide(100 * (total_enrollments - previous), previous) AS delta_pct",
    )


def department_quarters(
    enrollments: DataFrame, courses: DataFrame, year: int = YEAR
) -> DataFrame:
    """Return four rows per teaching department with quarterly enrollment and student counts, change, share and rank."""
    department_lookup = member_lookup(
        courses, COURSE, "department_id", where="department_id IS NOT NULL"
    )
    totals = (
        sign_ups(_filter_to_year(enrollments, year), department_lookup)
        .groupBy("department_id", F.expr("quarter(enrollment_date) AS quarter"))
        .agg(
            F.expr("count(*) AS total_enrollments"),
            F.expr("count(DISTINCT student_id) AS unique_students"),
        )
    )
    series = gap_free_series(
        totals,
        "department_id",
        "quarter",
        QUARTERS,
        ["total_enrollments", "unique_students"],
    )
    # Each quarter's window partition holds only one row per department.
    return series.selectExpr(
        "* EXCEPT (previous)",
        "total_enrollments - previous AS delta",
        "try_divide(100 * total_enrollments, sum(total_enrollments) OVER (PARTITION BY quarter)) AS share_pct",
        "rank() OVER (PARTITION BY quarter ORDER BY total_enrollments DESC) AS quarter_rank",
    )


def daily_seasonality(enrollments: DataFrame, year: int = YEAR) -> DataFrame:
    """Return enrollments for every day of the year with a trailing 7-day average, running total and weekday index."""
    date_spine = build_calendar(
        enrollments.sparkSession, Period.of_year(year)
    ).selectExpr("date AS enrollment_date")
    increments = sign_ups(_filter_to_year(enrollments, year)).selectExpr(
        "enrollment_date", "1 AS total_enrollments"
    )
    # The window partitions hold only one row per day of the year.
    year_partition = "PARTITION BY year(enrollment_date)"
    weekday_mean = (
        f"avg(total_enrollments) OVER ({year_partition}, dayofweek(enrollment_date))"
    )
    return sum_by(
        ["enrollment_date"], ["total_enrollments"], increments, date_spine
    ).selectExpr(
        "*",
        f"avg(total_enrollments) OVER ({year_partition} ORDER BY enrollment_date ROWS 6 PRECEDING) AS week_avg",
        f"sum(total_enrollments) OVER ({year_partition} ORDER BY enrollment_date) AS year_to_date",
        f"try_divide({weekday_mean}, avg(total_enrollments) OVER ({year_partition})) AS weekday_index",
    )


def cohort_retention(enrollments: DataFrame, year: int = YEAR) -> DataFrame:
    """Group students into cohorts by first enrollment month, and count those active in that and each later month.

    Each student's active months are encoded as a 12-bit mask, so everything after the first shuffle has under
    4,096 rows.
    """
    student_activity = (
        _filter_to_year(enrollments, year)
        .filter("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(
            F.expr("min(month(enrollment_date)) AS cohort_month"),
            F.expr("bit_or(shiftleft(1, month(enrollment_date))) AS active_months"),
        )
    )
    bitmask_counts = student_activity.groupBy("cohort_month", "active_months").count()
    cohort_months = bitmask_counts.selectExpr(
        "*", f"explode(sequence(cohort_month, {MONTHS[-1]})) AS active_month"
    )
    cohorts = cohort_months.groupBy("cohort_month", "active_month").agg(
        F.expr("sum(count) AS cohort_size"),
        F.expr("sum(count * bit_get(active_months, active_month)) AS active_students"),
    )
    return cohorts.selectExpr("*", "active_students / cohort_size AS retention")


def _filter_to_year(enrollments: DataFrame, year: int) -> DataFrame:
    return enrollments.filter(Period.of_year(year).contains("enrollment_date"))
