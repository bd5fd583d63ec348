"""Incrementally merge the change log (CDC) into stored enrollments to avoid a full reload."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.model import ENROLLMENTS, LONG, TEXT, TIMESTAMP, Table
from rollbook.operators.changes import (
    IS_DELETE,
    apply_changes,
    latest_changes,
    filter_newer_changes,
)
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.plans.loading.steps import write_table
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.store import Release, Store

log = logging.getLogger(__name__)

KEY = ENROLLMENTS.key
MERGED_ENROLLMENTS = Table(
    "merged_enrollments", {**ENROLLMENTS.types, "last_change_id": LONG}
)

# Tracks the last change applied to each id, including deletes, to detect stale changes that arrive late.
APPLIED_CHANGES = Table(
    "applied_changes", {KEY: TEXT, "changed_at": TIMESTAMP, "change_id": LONG}
)


class MergeResult(NamedTuple):
    """The published release and the counts of ids that the merge inserted, updated and deleted."""

    release: Release
    inserted: int
    updated: int
    deleted: int


def bootstrap_enrollments(path: str, store: Store) -> Release:
    """Initialize the stored table from a full Parquet export, which is read in place until the first merge."""
    draft = store.draft()
    draft.adopt(MERGED_ENROLLMENTS.name, path, MERGED_ENROLLMENTS.schema)
    draft.drop(APPLIED_CHANGES.name)
    draft.create(APPLIED_CHANGES.name, APPLIED_CHANGES.schema)
    return draft.publish()


def merge_changes(changes: DataFrame, store: Store) -> MergeResult:
    """Apply a batch from the change log. Batches may overlap, be replayed or arrive out of order."""
    draft = store.draft()
    target = draft.read(MERGED_ENROLLMENTS.name)
    applied_changes = draft.read(APPLIED_CHANGES.name)
    with scratch_scope(store.spark):
        pending_changes = materialize(
            filter_newer_changes(latest_changes(changes, KEY), applied_changes, KEY),
            "deciding-changes",
        )
        high_water_marks = latest_changes(
            applied_changes.unionByName(
                pending_changes.select(*applied_changes.columns)
            ),
            KEY,
        )
        counts, *_ = run_concurrently(
            store.spark,
            [
                lambda: _count_merge_operations(target, pending_changes),
                lambda: write_table(
                    draft,
                    MERGED_ENROLLMENTS,
                    apply_changes(target, pending_changes, KEY),
                ),
                lambda: write_table(draft, APPLIED_CHANGES, high_water_marks),
            ],
        )
    log.info(
        "%s: %d ids inserted, %d updated, %d deleted", MERGED_ENROLLMENTS.name, *counts
    )
    return MergeResult(draft.publish(), *counts)


def _count_merge_operations(
    target: DataFrame, pending_changes: DataFrame
) -> tuple[int, int, int]:
    matched_keys = join_lookups(
        target.select(KEY), Lookup(pending_changes.select(KEY), KEY, "left_semi")
    ).distinct()
    flagged_changes = pending_changes.join(
        matched_keys.selectExpr(KEY, "true AS known"), KEY, "left"
    )
    return flagged_changes.selectExpr(
        f"count_if(known IS NULL AND NOT {IS_DELETE})",
        f"count_if(known AND NOT {IS_DELETE})",
        f"count_if(known AND {IS_DELETE})",
    ).first()
