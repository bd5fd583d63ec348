"""Streaming job definitions, each combining a source table, a sink and a result reader."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.model import ENROLLMENT_CHANGES, ENROLLMENTS, STUDENT, Table
from rollbook.sources.exports import Exports
from rollbook.sources.store import Release, Store
from rollbook.streaming import changes, enrollments, history, warehouse
from rollbook.streaming.sink import StoreSink


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. ``read`` returns its result from any release of its store, even while the job is running."""

    source: Table
    make_sink: Callable[[Store, Exports], StoreSink]
    read: Callable[[Release], DataFrame]

    def catch_up(self, exports: Exports, store: Store) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        return self.read(
            self.make_sink(store, exports).catch_up(exports.stream(self.source))
        )

    def follow(self, exports: Exports, store: Store, interval: str) -> StreamingQuery:
        """Start a long-running query that polls for new files every ``interval``, such as ``1 minute``."""
        return self.make_sink(store, exports).start(
            exports.stream(self.source), interval
        )


FACT_APPEND = StreamJob(
    ENROLLMENTS,
    lambda store, _: enrollments.create_fact_append_sink(store),
    enrollments.appended_facts,
)
DEPARTMENT_SUMMARY = StreamJob(
    ENROLLMENTS, enrollments.department_summarizer, enrollments.department_totals
)
STUDENT_HISTORY = StreamJob(
    STUDENT.extracts,
    lambda store, _: history.create_history_sink(store, STUDENT),
    lambda release: history.read_history(release, STUDENT),
)
PORTAL_ENROLLMENTS = StreamJob(
    ENROLLMENT_CHANGES,
    lambda store, _: changes.create_enrollment_upsert_sink(store),
    changes.live_enrollments,
)
DAILY_ACTIVITY = StreamJob(
    ENROLLMENT_CHANGES,
    lambda store, _: changes.create_activity_count_sink(store),
    changes.daily_activity,
)
GRADING_DELAY = StreamJob(
    ENROLLMENT_CHANGES,
    lambda store, _: changes.create_grading_match_sink(store),
    changes.grading_delays,
)
WAREHOUSE_SYNC = StreamJob(
    ENROLLMENT_CHANGES,
    lambda store, _: warehouse.create_warehouse_sync_sink(store),
    warehouse.synced_courses,
)

STREAM_JOBS = {
    "warehouse": WAREHOUSE_SYNC,
    "facts": FACT_APPEND,
    "department-summary": DEPARTMENT_SUMMARY,
    "student-history": STUDENT_HISTORY,
    "portal-enrollments": PORTAL_ENROLLMENTS,
    "daily-activity": DAILY_ACTIVITY,
    "grading-delay": GRADING_DELAY,
}
