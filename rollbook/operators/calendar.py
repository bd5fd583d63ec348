"""Build the calendar dimension and look up date keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import Period, calendar_attributes
from rollbook.model import CALENDAR
from rollbook.operators.lookup import Lookup, join_lookups


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build a calendar with one row per day of ``period``."""
    offsets = spark.range(period.length, numPartitions=1)
    return with_calendar_attributes(
        offsets.selectExpr(f"date_add(DATE '{period.first}', int(id)) AS date")
    )


def build_covering_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Build a calendar covering every year that appears in ``date_column``."""
    years = (
        df.filter(f"{date_column} IS NOT NULL")
        .selectExpr(f"year({date_column}) AS year")
        .distinct()
    )
    return with_calendar_attributes(
        years.selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date"
        )
    )


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive the calendar dimension's columns from ``date``."""
    return dates.withColumns(calendar_attributes("date")).selectExpr(*CALENDAR.columns)


def date_key_lookup(calendar: DataFrame) -> Lookup:
    """Adds the key of ``enrollment_date`` as ``date_sk``, or null if the calendar lacks that day."""
    return Lookup(
        calendar.selectExpr("date AS enrollment_date", "date_sk"),
        "enrollment_date",
        "left",
    )


def fill_date_key(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Populate ``date_sk`` from the calendar. The column keeps its position, or is appended if missing."""
    columns = dict.fromkeys([*facts.columns, "date_sk"])
    return join_lookups(facts.drop("date_sk"), date_key_lookup(calendar)).selectExpr(
        *columns
    )
