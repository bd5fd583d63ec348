"""Streaming jobs for the portal's CDC stream, which contains duplicate and out-of-order events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import ENROLLMENTS
from rollbook.operators.changes import IS_DELETE, latest_changes
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.store import Draft, Release, Store
from rollbook.streaming.sink import IncrementalTable, StoreSink

LATENESS_THRESHOLD = timedelta(hours=24)


def _aggregate_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("activity_date", "op").agg(
        F.expr("sum(changes) AS changes"),
        F.expr("sum(late_changes) AS late_changes"),
        F.expr("max(last_logged_at) AS last_logged_at"),
    )


def _get_earliest_match(rows: DataFrame) -> DataFrame:
    """Return the earliest sign-up and grade times per enrollment. New changes can only move these earlier."""
    return rows.groupBy("enrollment_id").agg(
        F.expr("min(enrolled_at) AS enrolled_at"), F.expr("min(graded_at) AS graded_at")
    )


# Deletes are retained as tombstones, so a late-arriving older change cannot restore a deleted row.
_LATEST_CHANGES = IncrementalTable(
    "portal_enrollments", partial(latest_changes, key="enrollment_id")
)
_COUNTED_CHANGES = IncrementalTable("counted_changes")
_GRADING_EVENTS = IncrementalTable(
    "grading_events", lambda rows: rows.distinct().sortWithinPartitions("enrollment_id")
)
_GRADING_MATCHES = IncrementalTable("grading_matches", _get_earliest_match)
_DAILY_ACTIVITY = IncrementalTable("daily_activity", _aggregate_activity)


def create_enrollment_upsert_sink(store: Store) -> StoreSink:
    """Create a sink that upserts the latest change per enrollment. Read the result with ``live_enrollments``."""
    return StoreSink(store, "enrollment_upsert", _LATEST_CHANGES.add)


def live_enrollments(release: Release) -> DataFrame:
    """Return the portal's non-deleted enrollments, each with the ID and timestamp of its latest change."""
    latest_df = _LATEST_CHANGES.read(release)
    return latest_df.filter(f"NOT {IS_DELETE}").selectExpr(
        *ENROLLMENTS.columns, "change_id", "changed_at"
    )


def create_activity_count_sink(
    store: Store, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> StoreSink:
    """Create a sink that deduplicates changes and counts them by event date, however late they arrive."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes_df = batch_df.select(
            "change_id", "op", "changed_at", "logged_at"
        ).distinct()
        if _COUNTED_CHANGES.name in draft:
            # Change IDs increase monotonically in the log, so Parquet min/max statistics skip most stored rows.
            min_id, max_id = batch_df.agg(
                F.min("change_id"), F.max("change_id")
            ).first()
            counted_df = _COUNTED_CHANGES.read(draft).filter(
                F.col("change_id").between(min_id, max_id)
            )
            changes_df = join_lookups(
                changes_df,
                Lookup(counted_df.select("change_id"), "change_id", "left_anti"),
                profile=batch_df,
            )
        is_late = F.col("logged_at") > F.col("changed_at") + F.expr(
            f"INTERVAL {lateness_threshold.total_seconds()} SECONDS"
        )
        counts_df = _COUNTED_CHANGES.add(draft, changes_df).select(
            F.expr("date(changed_at) AS activity_date"),
            "op",
            F.expr("1L AS changes"),
            is_late.cast("long").alias("late_changes"),
            F.expr("logged_at AS last_logged_at"),
        )
        _DAILY_ACTIVITY.add(draft, counts_df)

    return StoreSink(store, "daily_activity", process_batch)


def daily_activity(release: Release) -> DataFrame:
    """Return the change count, late change count and latest log timestamp per date and operation."""
    return _DAILY_ACTIVITY.read(release)


def create_grading_match_sink(store: Store) -> StoreSink:
    """Create a sink that joins each sign-up to its first grade, regardless of arrival order.

    Read the result with ``grading_delays``.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        relevant_df = batch_df.filter(
            "enrollment_id IS NOT NULL AND (op = 'I' OR (op = 'U' AND grade <> ''))"
        )
        incoming_df = relevant_df.selectExpr(
            "enrollment_id", "op = 'I' AS is_sign_up", "changed_at"
        )
        draft.create(_GRADING_EVENTS.name, incoming_df.schema)
        existing_df = draft.read(_GRADING_EVENTS.name)
        new_df = _GRADING_EVENTS.add(draft, incoming_df)
        affected_ids_lookup = Lookup(
            new_df.select("enrollment_id").distinct(), "enrollment_id", "left_semi"
        )
        # Events are stored sorted by ID, so Parquet min/max statistics skip those outside the batch's ID range.
        in_id_range = F.col("enrollment_id").between(
            *new_df.agg(F.min("enrollment_id"), F.max("enrollment_id")).first()
        )
        events_df = new_df.unionByName(
            join_lookups(existing_df.filter(in_id_range), affected_ids_lookup)
        )
        _GRADING_MATCHES.add(draft, _find_candidate_matches(events_df))

    return StoreSink(store, "grading_delay", process_batch)


def grading_delays(release: Release) -> DataFrame:
    """Return each sign-up with its first grade time and the delay in calendar days. Both are null until graded."""
    return _GRADING_MATCHES.read(release).selectExpr(
        "*", "datediff(date(graded_at), date(enrolled_at)) AS delay_days"
    )


def _find_candidate_matches(events_df: DataFrame) -> DataFrame:
    """Return each enrollment's earliest sign-up, once with no grade and once per grade at or after the sign-up."""
    sign_ups_df = (
        events_df.filter("is_sign_up")
        .groupBy("enrollment_id")
        .agg(F.expr("min(changed_at) AS enrolled_at"))
    )
    grades_df = events_df.filter("NOT is_sign_up").selectExpr(
        "enrollment_id", "changed_at AS graded_at"
    )
    matched_df = join_lookups(
        grades_df,
        Lookup(sign_ups_df, "enrollment_id", condition="graded_at >= enrolled_at"),
    )
    return matched_df.unionByName(sign_ups_df, allowMissingColumns=True)
