"""Streaming jobs that ingest enrollment files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import PERIOD
from rollbook.functions.dates import Period
from rollbook.model import DEPARTMENT, DIMENSIONS, ENROLLMENTS, FACT_REJECTS, FACTS
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import sum_by
from rollbook.operators.screening import members
from rollbook.plans.loading import steps
from rollbook.plans.reporting import measures
from rollbook.plans.reporting.star import LiveStar, PublishedStar
from rollbook.session import run_concurrently
from rollbook.sources.arrivals import ENROLLMENT_FILE_TRACKER
from rollbook.sources.exports import Exports
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Release, Store
from rollbook.streaming.sink import IncrementalTable, StoreSink

_DEPARTMENT_TOTALS = "live_department_summary"
_COUNTED_STUDENTS = IncrementalTable("counted_students")
_TOTAL_COLUMNS = [
    "total_enrollments",
    "unique_students",
    "total_credits",
    *measures.BAND_COUNTS,
]


def create_fact_append_sink(
    warehouse: Store, clock: Callable[[], datetime] = datetime.now
) -> StoreSink:
    """Create a sink that appends each batch to the fact table, using the dimensions published at that time.

    Surrogate keys continue from the last stored fact. Rows that produce no fact are appended to the rejects table.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        steps.load_facts(draft, batch_df, clock(), append=True)
        for table in (FACTS, FACT_REJECTS):
            IncrementalTable(table.name).compact(draft)

    return StoreSink(
        warehouse, ENROLLMENT_FILE_TRACKER.stream, process_batch, steps.publish_checked
    )


def appended_facts(release: Release) -> DataFrame:
    """Return the stored facts with their natural keys and the student's department."""
    columns = [*ENROLLMENTS.columns, "date_sk", "credits", "student_department_id"]
    return PublishedStar(release).fact_rows(*columns).selectExpr(*columns)


def department_summarizer(
    store: Store, rosters: Exports, period: Period = PERIOD
) -> StoreSink:
    """Create a sink that maintains running totals by student department. Rosters are validated once, on creation.

    Distinct student counts are exact: counted IDs are stored, and only new IDs increment the count.
    """
    validation_tasks = (
        partial(materialize, members(rosters.read(dim.roster), dim), "members")
        for dim in DIMENSIONS
    )
    get_members = dict(
        zip(DIMENSIONS, run_concurrently(store.spark, validation_tasks))
    ).get

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        facts_df = LiveStar(batch_df, get_members, period).facts(
            "student_department_id"
        )
        by_student = facts_df.groupBy(
            F.expr("student_department_id AS department_id"), "student_id"
        )
        aggregated_df = by_student.agg(
            measures.total_enrollments(),
            measures.total_credits(),
            *measures.band_counts(),
        )
        student_totals_df = materialize(aggregated_df, "student-totals")

        students_df = student_totals_df.select("department_id", "student_id")
        draft.create(_COUNTED_STUDENTS.name, students_df.schema)
        new_students_df = join_lookups(
            students_df,
            Lookup(
                _COUNTED_STUDENTS.read(draft).select("student_id"),
                "student_id",
                "left_anti",
            ),
        )
        new_counts_df = _COUNTED_STUDENTS.add(draft, new_students_df).selectExpr(
            "department_id", "1L AS unique_students"
        )

        previous_totals = (
            [draft.read(_DEPARTMENT_TOTALS)] if _DEPARTMENT_TOTALS in draft else []
        )
        totals_df = sum_by(
            ["department_id"],
            _TOTAL_COLUMNS,
            student_totals_df,
            new_counts_df,
            *previous_totals,
        )
        draft.replace(
            _DEPARTMENT_TOTALS,
            totals_df.join(get_members(DEPARTMENT), "department_id", "left_semi"),
        )

    return StoreSink(store, "department_summary", process_batch)


def department_totals(release: Release) -> DataFrame:
    """Return running totals of enrollments, students, credits and grade bands for each known department."""
    return release.read(_DEPARTMENT_TOTALS)
