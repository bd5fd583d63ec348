"""Shared aggregate measures over the star schema's facts, each aliased to its report column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.grades import GRADE_BANDS, in_grade_band
from rollbook.functions.numbers import rounded_ratio
from rollbook.model import Dimension

BAND_COUNTS = [f"grade_{band}_count" for band in GRADE_BANDS]


def total_enrollments() -> Column:
    return F.expr("sum(weight) AS total_enrollments")


def count_distinct_members(dimension: Dimension) -> Column:
    """Count distinct surrogate keys exactly. Spark shuffles by group and key, spreading large groups across tasks."""
    return F.expr(
        f"count(DISTINCT {dimension.surrogate_key}) AS unique_{dimension.roster.name}"
    )


def total_credits() -> Column:
    return F.expr("coalesce(sum(credits * weight), 0) AS total_credits")


def credited_enrollments() -> Column:
    """Count the facts with non-null credits."""
    return F.expr("sum(if(credits IS NULL, 0, weight)) AS credited_enrollments")


def avg_credits() -> Column:
    return rounded_ratio(total_credits(), credited_enrollments()).alias("avg_credits")


def band_counts() -> list[Column]:
    return [
        F.sum(F.when(in_grade_band(band), F.col("weight")).otherwise(0)).alias(name)
        for band, name in zip(GRADE_BANDS, BAND_COUNTS)
    ]


def enrollment_date_range() -> list[Column]:
    return [
        F.expr("min(enrollment_date) AS first_enrollment"),
        F.expr("max(enrollment_date) AS last_enrollment"),
    ]
