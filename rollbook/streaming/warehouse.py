"""Incremental sync of a loaded warehouse from the CDC stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rollbook.model import ENROLLMENTS, FACT_REJECTS, FACTS, SYNCED_CHANGES, Table
from rollbook.operators.changes import (
    CHANGE_ORDER,
    IS_DELETE,
    latest_changes,
    filter_newer_changes,
)
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.plans.loading import steps
from rollbook.session import run_concurrently
from rollbook.sources.arrivals import CHANGE_FILE_TRACKER
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Release, Store
from rollbook.streaming.sink import IncrementalTable, StoreSink

_KEY = ENROLLMENTS.key
_APPLIED_CHANGES = IncrementalTable(SYNCED_CHANGES, partial(latest_changes, key=_KEY))


def create_warehouse_sync_sink(
    warehouse: Store, clock: Callable[[], datetime] = datetime.now
) -> StoreSink:
    """Create a sink that upserts or deletes facts based on each enrollment's latest change.

    The four summaries are published in the same release. Unchanged facts keep their surrogate keys, and changed rows
    that produce no fact go to the rejects table. Parquet has no row-level deletes, so each batch rewrites the fact
    table; use a long trigger interval. After a batch load rebuilds the facts, the entire change log is replayed.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.state[steps.SUMMARIES_ENABLED] = True
        draft.create(_APPLIED_CHANGES.name, batch_df.select(_KEY, *CHANGE_ORDER).schema)
        pending_df = materialize(
            filter_newer_changes(
                latest_changes(batch_df, _KEY), _APPLIED_CHANGES.read(draft), _KEY
            ),
            "changes",
        )

        def delete_changed_rows(table: Table) -> None:
            unchanged_df = join_lookups(
                draft.read(table.name),
                Lookup(pending_df.select(_KEY), _KEY, "left_anti"),
            )
            steps.write_table(draft, table, unchanged_df)

        record_changes = partial(
            _APPLIED_CHANGES.add, draft, pending_df.select(_KEY, *CHANGE_ORDER)
        )
        run_concurrently(
            draft.spark,
            [
                record_changes,
                *(
                    partial(delete_changed_rows, table)
                    for table in (FACTS, FACT_REJECTS)
                ),
            ],
        )
        steps.load_facts(
            draft,
            pending_df.filter(f"NOT {IS_DELETE}").select(ENROLLMENTS.columns),
            clock(),
            append=True,
        )

    return StoreSink(
        warehouse, CHANGE_FILE_TRACKER.stream, process_batch, steps.publish_checked
    )


def synced_courses(release: Release) -> DataFrame:
    """Return the main metrics from the stored course summary."""
    return release.read("course_performance").select(
        "course_id",
        "total_enrollments",
        "unique_students",
        "grade_a_count",
        "first_enrollment",
        "last_enrollment",
    )
