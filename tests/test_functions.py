from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.functions.dates import Period, timestamp_literal
from rollbook.functions.grades import grade_tenths, in_grade_band, is_passing
from rollbook.functions.numbers import percentage, rounded_ratio
from rollbook.operators.calendar import build_calendar
from tests.support import make_df


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    ratios = {
        (201, 200): "1.01",
        (202, 201): "1.00",
        (-201, 200): "-1.01",
        (1_005 * 10**10 - 1, 10**13): "1.00",
    }
    df = make_df(spark, "top bigint, bottom bigint", [*ratios, (1, 0)])
    results = df.select("*", rounded_ratio(F.col("top"), F.col("bottom"))).collect()
    expected = {operands: Decimal(ratio) for operands, ratio in ratios.items()} | {
        (1, 0): None
    }
    assert {row[:2]: row[2] for row in results} == expected


def test_percentage_rounds_to_two_decimal_places(spark):
    df = make_df(spark, "part bigint, whole bigint", [(1, 3), (1, 32), (7, 7)])
    assert [
        str(row[0]) for row in df.select(percentage("part", "whole")).collect()
    ] == ["33.33", "3.13", "100.00"]


def test_grade_functions_require_exact_match(spark):
    expected = [
        ("C-", True, True, 17),
        ("F", False, False, 0),
        ("P", False, True, None),
        ("c", False, False, None),
    ]
    grades_df = make_df(spark, "grade string", [row[:1] for row in expected])
    assert (
        grades_df.select(
            "grade", in_grade_band("c"), is_passing(), grade_tenths()
        ).collect()
        == expected
    )


def test_calendar_covers_every_day_of_leap_year(spark):
    rows_by_date = {
        row.date: row for row in build_calendar(spark, Period.of_year(2024)).collect()
    }
    assert (
        sorted(rows_by_date) == Period.of_year(2024).days() and len(rows_by_date) == 366
    )
    assert rows_by_date[date(2024, 2, 29)][2:] == (
        29,
        2,
        2024,
        1,
        4,
        "Thursday",
        "February",
        False,
        2024,
        1,
    )
    assert rows_by_date[date(2024, 12, 29)][2:] == (
        29,
        12,
        2024,
        4,
        0,
        "Sunday",
        "December",
        True,
        2024,
        4,
    )
    assert rows_by_date[date(2024, 12, 30)].date_sk == 20241230


def test_period_rejects_end_before_start():
    assert Period(date(2024, 1, 31), date(2024, 3, 30)).month_ends() == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    with pytest.raises(ValueError):
        Period(date(2026, 1, 2), date(2026, 1, 1))


def test_timestamp_literal_preserves_wall_clock_time(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 5)
    tz_aware_time = dst_gap_time.replace(tzinfo=timezone(timedelta(hours=9)))
    assert (
        session.range(1).select(timestamp_literal(tz_aware_time)).first()[0]
        == dst_gap_time
    )
