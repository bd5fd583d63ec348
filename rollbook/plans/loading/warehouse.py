"""End-to-end warehouse loads. Each publishes all of its tables atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.defaults import PERIOD
from rollbook.errors import ConstraintViolation
from rollbook.functions.dates import Period, timestamp_literal
from rollbook.model import (
    DIMENSIONS,
    ENROLLMENTS,
    EXPORTS,
    FACT_DIMENSIONS,
    FACT_REJECTS,
    STAGING_TABLES,
    STAR_TABLES,
    Dimension,
)
from rollbook.operators.constraints import length_violation_counts
from rollbook.operators.rows import union_all
from rollbook.plans.loading import steps
from rollbook.session import run_concurrently
from rollbook.sources.exports import Exports
from rollbook.sources.literals import literal_table
from rollbook.sources.store import Draft, Release, Store

log = logging.getLogger(__name__)


def load_warehouse(
    exports: Exports,
    store: Store,
    run_time: datetime | None = None,
    *,
    period: Period = PERIOD,
    strict: bool = False,
) -> Release:
    """Run the scheduled load: stage the five exports, merge the dimensions, and rebuild the date and fact tables.

    Handles both initial and subsequent loads, and is safe to rerun after a failure. Invalid rows are quarantined
    in the ``rejected_`` tables. With ``strict``, a rejected roster row, an enrollment without an id or a string
    exceeding its maximum length fails the entire load instead.
    """
    run_time = (run_time or datetime.now()).replace(tzinfo=None)
    draft = prepare_load(exports, store, run_time, period)
    steps.load_facts(draft, draft.read(ENROLLMENTS.staging.name), run_time)
    if strict:
        _raise_on_violations(draft, run_time)
    return steps.publish_checked(draft)


def prepare_load(
    exports: Exports, store: Store, run_time: datetime, period: Period = PERIOD
) -> Draft:
    """Load the staging tables and dimensions, including the date dimension, into an unpublished draft.

    The draft is saved as a checkpoint, so a load that fails later resumes from here when rerun with the same
    run time and unchanged files.
    """
    checkpoint_key = (
        f"{run_time} {period} {exports.file_format} {exports.fingerprint(EXPORTS)}"
    )
    if draft := store.saved_draft(checkpoint_key):
        log.info("resuming the load of %s after its dimensions", run_time)
        return draft
    draft = steps.begin_load(store)

    def stage_enrollments() -> None:
        with steps.covering_enrollments(draft, exports):
            steps.stage(draft, exports, ENROLLMENTS)

    run_concurrently(
        store.spark,
        [
            lambda: steps.load_dimensions(draft, exports, run_time, period),
            stage_enrollments,
        ],
    )
    draft.save(checkpoint_key)
    return draft


def load_fact_star(
    exports: Exports, store: Store, run_time: datetime, *, period: Period = PERIOD
) -> Release:
    """Load only the fact table and the dimensions it references, without staging the enrollments."""
    draft = steps.begin_load(store)
    steps.load_dimensions(draft, exports, run_time, period, FACT_DIMENSIONS)
    with steps.covering_enrollments(draft, exports):
        enrollments = exports.read(ENROLLMENTS)
    steps.load_facts(draft, enrollments, run_time)
    return steps.publish_checked(draft)


def backfill_history(
    exports: Exports, store: Store, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Release:
    """Build or extend the dimensions' history from the archive of dated extracts."""
    return merge_extracts(
        {dim: exports.read(dim.extracts) for dim in dimensions}, store
    )


def merge_extracts(extracts: Mapping[Dimension, DataFrame], store: Store) -> Release:
    """Merge new dated extracts, including late-arriving ones, and publish the dimensions atomically."""
    draft = steps.begin_load(store)
    steps.load_extracts(draft, extracts)
    return steps.publish_checked(draft)


def reset_warehouse(store: Store, period: Period = PERIOD) -> Release:
    """Recreate all tables, populating only the date dimension, and restart surrogate keys at 1."""
    draft = store.draft()
    steps.drop_tables(draft)
    steps.create_tables(draft)
    steps.fill_calendar(draft, period)
    return steps.publish(draft)


def publish_to_metastore(store: Store, database: str) -> Release:
    """Register the tables and the eight views in a metastore database. Every later publish refreshes them."""
    draft = steps.begin_load(store)
    draft.state.update({steps.VIEW_DATABASE: database, steps.SUMMARIES_ENABLED: True})
    return steps.publish(draft)


def load_report(release: Release) -> DataFrame:
    """Return each staging and warehouse table's row count and last load metrics, using only release metadata."""
    rows = [
        {
            "table_name": table.name,
            "row_count": release.row_count(table.name),
            **vars(steps.LoadRecord.of(release, table)),
        }
        for table in (*STAGING_TABLES, *STAR_TABLES)
    ]
    metrics = (
        "row_count",
        "inserted_rows",
        "updated_rows",
        "rejected_rows",
        "extra_rows",
    )
    return literal_table(
        release.spark,
        rows,
        "table_name string, " + ", ".join(f"{name} bigint" for name in metrics),
    )


def _raise_on_violations(draft: Draft, run_time: datetime) -> None:
    is_current_load = F.col("loaded_at") == timestamp_literal(run_time)
    rejects = {
        dim.roster.name: draft.read(dim.rejects.name).filter(is_current_load)
        for dim in DIMENSIONS
    }
    rejects[ENROLLMENTS.name] = draft.read(FACT_REJECTS.name).filter("reason = 'no_id'")
    reject_counts = [
        df.groupBy(F.expr(f"'{name} ' || reason")).count()
        for name, df in rejects.items()
    ]
    length_errors = [
        length_violation_counts(draft.read(table.name), table.widths).selectExpr(
            f"'{table.name} too_wide ' || column_name", "too_long_rows"
        )
        for table in STAGING_TABLES
    ]
    errors = (
        union_all(df.toDF("fault", "rows") for df in (*reject_counts, *length_errors))
        .filter("rows > 0")
        .collect()
    )
    if errors:
        raise ConstraintViolation(
            "; ".join(
                f"{error}: {row_count} rows" for error, row_count in sorted(errors)
            )
        )
