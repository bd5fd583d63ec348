"""Datasets for the dashboard's six charts. Each reads one summary view, which may be materialized.

Charts group by name, so departments, instructors or courses that share a name are aggregated together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import percentage
from rollbook.operators.rows import sum_by
from rollbook.plans.reporting.measures import BAND_COUNTS
from rollbook.plans.reporting.views import sort_by_measure_desc


def department_distribution(department_summary: DataFrame) -> DataFrame:
    """Sum enrollments by department name."""
    return sum_by(["department_name"], ["total_enrollments"], department_summary)


def monthly_series(monthly_trends: DataFrame) -> DataFrame:
    """Sum enrollments by month across all years, in calendar order."""
    return sum_by(
        ["month", "month_name"], ["total_enrollments"], monthly_trends
    ).orderBy("month")


def grade_distribution(department_summary: DataFrame) -> DataFrame:
    """Sum the A, B and C grade band counts by department name."""
    return sum_by(["department_name"], BAND_COUNTS, department_summary)


def instructor_ranking(instructor_workload: DataFrame) -> DataFrame:
    """Sum enrollments by instructor name, highest total first."""
    totals = sum_by(["instructor_name"], ["total_enrollments"], instructor_workload)
    return sort_by_measure_desc(totals, "total_enrollments", "instructor_name")


def course_success(course_performance: DataFrame) -> DataFrame:
    """Return the unweighted mean of per-course A grade percentages by course name, highest first."""
    rates = course_performance.groupBy("course_name").agg(
        _unweighted_mean(percentage("grade_a_count", "total_enrollments")).alias(
            "success_rate"
        )
    )
    return sort_by_measure_desc(rates, "success_rate", "course_name")


def headline_avg_credits(
    department_summary: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the mean of per-department average credits, weighting departments equally regardless of size."""
    return department_summary.agg(
        _unweighted_mean(F.col("avg_credits")).alias("avg_credits"), *extra_aggs
    )


def _unweighted_mean(decimal_column: Column) -> Column:
    """Divide the exact sum by the count, because ``avg`` on a decimal would limit the result to six decimal places."""
    return F.try_divide(F.sum(decimal_column).cast("double"), F.count(decimal_column))
