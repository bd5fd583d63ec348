"""Short-term forecast of daily enrollments per teaching department."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import Period, date_literal
from rollbook.model import COURSE
from rollbook.plans.analytics.sign_ups import member_lookup, sign_ups
from rollbook.sources.scratch import materialize


def forecast_enrollments(
    enrollments: DataFrame,
    courses: DataFrame,
    training: Period,
    horizon: Period,
    recent_weeks: int = 4,
) -> DataFrame:
    """Return predicted and actual enrollments for each department and day of ``horizon``.

    A single department's daily counts are too sparse to estimate trend or weekly seasonality, so both are pooled
    across departments. The expected count is the mean total for the same weekday in the last ``recent_weeks`` of
    training, scaled by the department's share of enrollments over the full training period. The prediction is the
    median of a Poisson distribution with that mean, which minimizes expected absolute error.
    """
    department_lookup = member_lookup(
        courses, COURSE, "department_id", where="department_id IS NOT NULL"
    )
    in_range = enrollments.filter(
        training.contains("enrollment_date") | horizon.contains("enrollment_date")
    )
    counts = (
        sign_ups(in_range, department_lookup)
        .groupBy("department_id", F.expr("enrollment_date AS forecast_date"))
        .count()
    )
    daily_counts = materialize(counts, "daily-enrollments")
    history = daily_counts.filter(training.contains("forecast_date"))

    # Safe to collect: one row per training day.
    daily_totals = dict(history.groupBy("forecast_date").sum("count").collect())
    training_total = sum(daily_totals.values()) or 1
    recent_days = Period(
        max(training.first, training.last - timedelta(days=7 * recent_weeks - 1)),
        training.last,
    ).days()
    daily_rates = []
    for day in horizon.days():
        reference_days = [
            past_day for past_day in recent_days if past_day.weekday() == day.weekday()
        ] or recent_days
        rate = (
            sum(daily_totals.get(past_day, 0) for past_day in reference_days)
            / len(reference_days)
            / training_total
        )
        daily_rates.append(
            F.struct(
                date_literal(day).alias("forecast_date"), F.lit(rate).alias("rate")
            )
        )

    departments = history.groupBy("department_id").agg(
        F.expr("sum(count) AS trained_on")
    )
    expected = departments.select("*", F.inline(F.array(*daily_rates))).selectExpr(
        "*", "trained_on * rate AS expected"
    )
    actuals = daily_counts.filter(horizon.contains("forecast_date"))
    return expected.join(
        actuals, ["department_id", "forecast_date"], "left"
    ).selectExpr(
        "department_id",
        "forecast_date",
        "coalesce(count, 0) AS actual_enrollments",
        "double(if(expected <= ln(2), 0, floor(expected + 1 / 3 - 0.02 / expected))) AS predicted_enrollments",
    )
