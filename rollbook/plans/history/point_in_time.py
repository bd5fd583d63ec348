"""Reports that use point-in-time dimension attributes, whereas the main fact table uses current ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import PERIOD
from rollbook.functions.dates import Period, date_key, date_literal
from rollbook.model import COURSE, ENROLLMENTS, FACTS_AS_OF, INSTRUCTOR, STUDENT
from rollbook.operators.as_of import as_of_lookup, value_intervals, version_intervals
from rollbook.operators.lookup import join_lookups, join_lookups_with_aqe
from rollbook.sources.store import Store

# The most commonly used attribute of each dimension version is denormalized onto the fact alongside its keys.
_AS_OF_ATTRIBUTES = {
    STUDENT: ("department_id", "student_department_id"),
    COURSE: ("credits", "credits"),
    INSTRUCTOR: ("department_id", "instructor_department_id"),
}

TRANSCRIPT_FIELDS = (
    "enrollment_date",
    "course_id",
    "semester",
    "grade",
    "first_name",
    "last_name",
)


def load_facts_as_of(
    enrollments: DataFrame, store: Store, period: Period = PERIOD
) -> DataFrame:
    """Publish and return a second fact table, keyed to the dimension versions valid on each enrollment date."""
    release = store.latest()
    lookups, dimension_columns = [], []
    for dimension, (source_col, output_col) in _AS_OF_ATTRIBUTES.items():
        effective_date_col = f"{dimension.role}_effective_date"
        intervals = version_intervals(release.read(dimension.table.name), dimension)
        columns = (
            dimension.surrogate_key,
            f"effective_date AS {effective_date_col}",
            f"{source_col} AS {output_col}",
        )
        lookups.append(
            as_of_lookup(intervals, dimension.key, "enrollment_date", *columns)
        )
        dimension_columns += [dimension.surrogate_key, effective_date_col, output_col]

    valid_enrollments = enrollments.filter(
        F.isnotnull("enrollment_id") & period.contains("enrollment_date")
    )
    facts = join_lookups(valid_enrollments, *lookups).select(
        *ENROLLMENTS.columns,
        date_key("enrollment_date").alias("date_sk"),
        *dimension_columns,
    )
    return store.publish_table(FACTS_AS_OF, facts)


def credit_restatement(enrollments: DataFrame, course_extracts: DataFrame) -> DataFrame:
    """Compare each course's total credits as of the enrollment dates with the total at its current credit value."""
    valid_enrollments = enrollments.dropna(subset=["course_id", "enrollment_date"])
    daily_counts = (
        valid_enrollments.distinct().groupBy("course_id", "enrollment_date").count()
    )
    latest_credits = (
        "first(credits) OVER (PARTITION BY course_id ORDER BY effective_date DESC)"
    )
    intervals = value_intervals(course_extracts, COURSE, ["credits"])
    credits_lookup = as_of_lookup(
        intervals,
        "course_id",
        "enrollment_date",
        "credits AS credits_then",
        f"{latest_credits} AS credits_now",
    )
    # Pre-aggregation leaves at most one row per course and day, so hot key detection is unnecessary.
    by_course = join_lookups_with_aqe(daily_counts, credits_lookup).groupBy("course_id")
    return by_course.agg(
        F.expr("sum(count) AS total_enrollments"),
        F.expr(
            "sum(if(credits_then <=> credits_now, 0, count)) AS restated_enrollments"
        ),
        F.expr("coalesce(sum(credits_then * count), 0) AS credits_then"),
        F.expr("coalesce(sum(credits_now * count), 0) AS credits_now"),
    )


def get_month_end_headcounts(
    student_extracts: DataFrame, period: Period = PERIOD
) -> DataFrame:
    """Count students per department at each month end. Empty department ids are treated as null."""
    intervals = value_intervals(student_extracts, STUDENT, ["department_id"])
    interval_counts = intervals.groupBy(
        F.expr("nullif(department_id, '') AS department_id"),
        "effective_date",
        "expiry_date",
    ).count()
    month_ends = F.array(*map(date_literal, period.month_ends())).cast("array<date>")
    active_intervals = interval_counts.withColumn(
        "as_of_date", F.explode(month_ends)
    ).filter(
        "effective_date <= as_of_date AND (expiry_date IS NULL OR as_of_date < expiry_date)"
    )
    return active_intervals.groupBy("as_of_date", "department_id").agg(
        F.expr("sum(count) AS headcount")
    )


def build_transcript_lines(
    enrollments: DataFrame, student_extracts: DataFrame
) -> DataFrame:
    """Return one row per distinct enrollment of a known student, with their name as of the enrollment date."""
    valid_enrollments = enrollments.dropna(
        subset=["student_id", "course_id", "enrollment_date"]
    )
    intervals = value_intervals(student_extracts, STUDENT, ["first_name", "last_name"])
    name_lookup = as_of_lookup(
        intervals, "student_id", "enrollment_date", "first_name", "last_name"
    )
    return join_lookups(
        valid_enrollments.distinct(), name_lookup, profile=valid_enrollments
    ).selectExpr("student_id", *TRANSCRIPT_FIELDS)


def build_transcripts(lines: DataFrame) -> DataFrame:
    """Aggregate transcript lines into one row per student, with the lines in the sorted array ``entries``.

    Each transcript must fit in a single row. If enrollments may be heavily skewed toward one id, such as a
    placeholder account, use the unaggregated lines instead.
    """
    return lines.groupBy("student_id").agg(
        F.expr("count(*) AS entry_count"),
        F.expr(
            f"sort_array(collect_list(struct({', '.join(TRANSCRIPT_FIELDS)}))) AS entries"
        ),
    )
