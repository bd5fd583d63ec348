"""Warehouse load steps. Each writes to a draft, so no changes are visible until ``publish_checked``."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.errors import ConstraintViolation, RollbookError
from rollbook.functions.dates import Period, timestamp_literal
from rollbook.model import (
    CALENDAR,
    COURSE,
    COURSE_KEYS,
    COURSES,
    DEPARTMENT,
    DIMENSIONS,
    ENROLLMENTS,
    FACT_DIMENSIONS,
    FACT_REJECTS,
    FACTS,
    AUXILIARY_TABLES,
    SYNCED_CHANGES,
    UNDATED_FACTS,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
)
from rollbook.operators.calendar import build_calendar
from rollbook.operators.constraints import UniqueKey, validate_keys
from rollbook.operators.facts import resolve_enrollment_keys
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.numbering import number_rows
from rollbook.operators.rows import replicate_rows
from rollbook.operators.screening import Snapshots, members
from rollbook.operators.sizing import fits_broadcast
from rollbook.operators.versions import merge_in_place, merge_with_history, retell
from rollbook.plans.reporting.dashboard import write_summaries
from rollbook.plans.reporting.metastore import update_metastore_views
from rollbook.plans.reporting.star import PublishedStar
from rollbook.session import run_concurrently
from rollbook.sources.arrivals import CHANGE_FILE_TRACKER, ENROLLMENT_FILE_TRACKER
from rollbook.sources.csv_split import MALFORMED_REASON
from rollbook.sources.exports import Exports
from rollbook.sources.literals import literal_table
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.store import Draft, Release, Store

log = logging.getLogger(__name__)

# Release state keys: the metastore database kept in sync with the warehouse, and whether summaries are stored.
VIEW_DATABASE = "view_database"
SUMMARIES_ENABLED = "keeps_summaries"

_FACT_KEY = UniqueKey(FACTS.name, FACTS.key)
WAREHOUSE_KEYS = (
    *(UniqueKey(dim.table.name, dim.key, where=dim.current) for dim in DIMENSIONS),
    *(
        UniqueKey(dim.table.name, dim.surrogate_key, used_by=(FACTS.name,))
        for dim in FACT_DIMENSIONS
    ),
    UniqueKey(DEPARTMENT.table.name, DEPARTMENT.surrogate_key),
    UniqueKey(CALENDAR.name, CALENDAR.key, used_by=(FACTS.name,)),
    _FACT_KEY,
)


@dataclass(frozen=True)
class LoadRecord:
    """Metrics from a table's last load and high-water marks for the next one, published with the table."""

    last_key: int = 0
    last_change: str | None = None
    inserted_rows: int = 0
    updated_rows: int = 0
    rejected_rows: int = 0
    extra_rows: int = 0
    # Maps each snapshot timestamp merged into a dimension to the last release that loaded a snapshot for it.
    deliveries: dict[str, int] = field(default_factory=dict)
    repaired: bool = False

    @classmethod
    def of(cls, release: Release, table: Table) -> LoadRecord:
        return cls(**release.state.get(table.name, {}))

    @property
    def changed_at(self) -> datetime:
        return (
            datetime.fromisoformat(self.last_change)
            if self.last_change
            else datetime.min
        )

    @property
    def delivery_times(self) -> list[datetime]:
        return [datetime.fromisoformat(timestamp) for timestamp in self.deliveries]

    def save(self, draft: Draft, table: Table) -> None:
        draft.state[table.name] = asdict(self)
        counts = (self.inserted_rows, self.updated_rows, self.rejected_rows)
        log.info(
            "%s: %d rows (%d inserted, %d updated, %d rejected)",
            table.name,
            draft.row_count(table.name),
            *counts,
        )


def begin_load(store: Store) -> Draft:
    """Open a draft and create any missing warehouse tables."""
    draft = store.draft()
    create_tables(draft)
    return draft


def create_tables(draft: Draft) -> None:
    """Create any missing warehouse tables as empty tables with their declared schemas."""
    for table in WAREHOUSE_TABLES:
        draft.create(table.name, table.schema)


def drop_tables(draft: Draft) -> None:
    """Drop any existing warehouse tables and reset their key counters and stream offsets."""
    _reset_streams(draft)
    for name in (*(table.name for table in WAREHOUSE_TABLES), *AUXILIARY_TABLES):
        draft.drop(name)
        draft.state.pop(name, None)


def write_table(
    draft: Draft, table: Table, rows: DataFrame, *, append: bool = False
) -> int:
    """Write the table's declared columns from ``rows``, enforcing NOT NULL on required columns."""
    write = draft.append if append else draft.replace
    return write(table.name, rows.selectExpr(*table.columns), required=table.required)


def stage(draft: Draft, exports: Exports, table: Table) -> DataFrame:
    """Overwrite a staging table with today's export and return it. A malformed CSV record fails the load here."""
    try:
        with scratch_scope(draft.spark):
            staged_count = write_table(draft, table.staging, exports.read(table))
    except SparkRuntimeException as error:
        if MALFORMED_REASON not in str(error):
            raise
        raise ConstraintViolation(
            error.getMessageParameters()["errorMessage"]
        ) from error
    LoadRecord(inserted_rows=staged_count).save(draft, table.staging)
    return draft.read(table.staging.name)


def merge_dimension(draft: Draft, dimension: Dimension, deliveries: Snapshots) -> None:
    """Merge snapshots into a dimension, archive them, and store rejected rows with their reasons.

    Extracts for dates already loaded are skipped, so replaying the full archive is idempotent. A late-arriving
    extract, older than a loaded snapshot, rebuilds the history from its date while preserving surrogate keys.
    """
    table = dimension.table
    previous = LoadRecord.of(draft, dimension.table)
    target, deliveries = draft.read(table.name), deliveries.without(
        previous.delivery_times
    )
    earliest_time = deliveries.earliest() if previous.deliveries else datetime.max
    if earliest_time is None:
        LoadRecord(
            previous.last_key, previous.last_change, deliveries=previous.deliveries
        ).save(draft, table)
        return

    incoming = deliveries.with_times().select(*dimension.roster.columns, "loaded_at")
    if is_late := any(
        earliest_time < timestamp for timestamp in previous.delivery_times
    ):
        log.info("%s: repairing the history from %s on", table.name, earliest_time)
        merge = partial(
            retell,
            target,
            _read_archived_rows(draft, dimension).unionByName(incoming),
            earliest_time,
        )
    else:
        merge = partial(
            merge_with_history if dimension.keeps_history else merge_in_place,
            target,
            deliveries,
        )
    metrics = Observation()
    archive_metrics = Observation()

    def write_dimension() -> None:
        merged = merge(dimension, previous.last_key).observe(
            metrics,
            F.expr(
                f"count_if({dimension.surrogate_key} > {previous.last_key}) AS inserted_rows"
            ),
            F.expr("count_if(is_updated) AS updated_rows"),
            F.expr("string(max(updated_at)) AS last_change"),
        )
        write_table(draft, table, merged)

    def write_archive() -> None:
        observed = incoming.observe(
            archive_metrics,
            F.expr("to_json(collect_set(loaded_at)::array<string>) AS times"),
        )
        write_table(
            draft,
            dimension.archive,
            observed.withColumn("release", F.lit(draft.number)),
            append=True,
        )

    def write_rejects() -> int:
        if earliest_time in previous.delivery_times:
            retained = draft.read(dimension.rejects.name).filter(
                F.col("loaded_at") != timestamp_literal(earliest_time)
            )
            write_table(draft, dimension.rejects, retained)
        return write_table(
            draft, dimension.rejects, deliveries.rejected(dimension), append=True
        )

    with scratch_scope(draft.spark):
        *_, rejected = run_concurrently(
            draft.spark, [write_dimension, write_archive, write_rejects]
        )
    loaded = previous.deliveries | dict.fromkeys(
        json.loads(archive_metrics.get["times"]), draft.number
    )
    last_key = previous.last_key + metrics.get["inserted_rows"]
    LoadRecord(
        last_key,
        rejected_rows=rejected,
        deliveries=loaded,
        repaired=is_late,
        **metrics.get,
    ).save(draft, table)


def load_dimensions(
    draft: Draft,
    exports: Exports,
    run_time: datetime,
    period: Period,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Stage today's rosters, merge each into its dimension, and rebuild the date dimension."""
    if run_time < last_change(draft):
        raise RollbookError(
            f"cannot load as of {run_time}: the warehouse last changed at {last_change(draft)}"
        )

    def load_dimension(dimension: Dimension) -> None:
        merge_dimension(
            draft,
            dimension,
            Snapshots.single(stage(draft, exports, dimension.roster), run_time),
        )
        if dimension is COURSE:
            _get_course_keys(draft)

    merge_tasks = [partial(load_dimension, dim) for dim in dimensions]
    run_concurrently(draft.spark, [*merge_tasks, partial(fill_calendar, draft, period)])


def load_extracts(draft: Draft, extracts: Mapping[Dimension, DataFrame]) -> None:
    """Merge each roster's dated extracts into its dimension in date order, regardless of arrival order."""
    merge_tasks = (
        partial(merge_dimension, draft, dim, Snapshots.dated(df))
        for dim, df in extracts.items()
    )
    run_concurrently(draft.spark, merge_tasks)


def last_change(release: Release) -> datetime:
    """Return the latest change timestamp across all dimensions. A load's run time must not be earlier."""
    return max(LoadRecord.of(release, dim.table).changed_at for dim in DIMENSIONS)


def fill_calendar(draft: Draft, period: Period) -> None:
    """Overwrite the date dimension with one row per day of ``period``."""
    day_count = write_table(draft, CALENDAR, build_calendar(draft.spark, period))
    LoadRecord(inserted_rows=day_count).save(draft, CALENDAR)


@contextmanager
def covering_enrollments(draft: Draft, exports: Exports) -> Iterator[None]:
    """Wrap the enrollment read for a fact rebuild, failing if the files change within the block.

    Resets the streams so that only the files read for the rebuild are marked as processed.
    """
    files = exports.files(ENROLLMENTS)
    _reset_streams(draft, files)
    yield
    if exports.files(ENROLLMENTS) != files:
        raise RollbookError(
            "the enrollment files changed while they were read; run the load again"
        )


def load_facts(
    draft: Draft, enrollments: DataFrame, run_time: datetime, *, append: bool = False
) -> None:
    """Load enrollments as facts using the current dimension keys, and store rejected rows with their reasons.

    Unless ``append`` is set, the fact table is overwritten and its keys restart at 1.
    """
    if not append:
        draft.drop(UNDATED_FACTS)
    last_key = LoadRecord.of(draft, FACTS).last_key if append else 0
    key_lookups = _get_fact_key_lookups(draft)
    metrics = Observation()
    row_counts = {dim: draft.row_count(dim.table.name) for dim in key_lookups}
    resolved = resolve_enrollment_keys(
        enrollments, key_lookups, draft.read(CALENDAR.name), row_counts
    )
    with scratch_scope(draft.spark):
        replicated = replicate_rows(
            resolved, "if(reason IS NULL, copies, 1)", key_lookups[COURSE]
        )
        numbered = number_rows(
            replicated, FACTS.key, after=last_key, where="reason IS NULL"
        )
        facts = numbered.filter("reason IS NULL").withColumn(
            "created_at", timestamp_literal(run_time)
        )
        observed = facts.observe(metrics, F.expr("count_if(copy_no > 0) AS extra"))
        inserted, rejected = run_concurrently(
            draft.spark,
            [
                lambda: write_table(
                    draft,
                    FACTS,
                    observed.sortWithinPartitions("date_sk"),
                    append=append,
                ),
                lambda: write_table(
                    draft,
                    FACT_REJECTS,
                    numbered.filter("reason IS NOT NULL"),
                    append=append,
                ),
            ],
        )
    extra = metrics.get["extra"]
    log.info(
        "%d enrollments gave no fact; repeated course rows gave %d extra facts",
        rejected,
        extra,
    )
    LoadRecord(
        last_key + inserted,
        inserted_rows=inserted,
        rejected_rows=rejected,
        extra_rows=extra,
    ).save(draft, FACTS)


def publish_checked(draft: Draft) -> Release:
    """Validate key uniqueness and referential integrity for the newly written rows, then publish the draft.

    If a dimension's history was repaired, facts from earlier loads are validated too.
    """
    keys = [
        key
        for key in WAREHOUSE_KEYS
        if any(map(draft.has_added, (key.table, *key.used_by)))
    ]
    if keys:
        facts = draft.read_added(FACTS.name)
        if any(
            draft.has_added(dim.table.name) and LoadRecord.of(draft, dim.table).repaired
            for dim in DIMENSIONS
        ):
            facts, keys = draft.read(FACTS.name), [*dict.fromkeys([*keys, _FACT_KEY])]
        tables = {
            name: _get_rows_to_validate(draft, name, facts)
            for name in dict.fromkeys(key.table for key in keys)
        }
        validate_keys(tables, keys)
    return publish(draft)


def publish(draft: Draft) -> Release:
    """Publish the draft, refreshing the summary tables and metastore views where enabled."""
    if draft.state.get(SUMMARIES_ENABLED):
        write_summaries(PublishedStar(draft), draft)
    release = draft.publish()
    if database := release.state.get(VIEW_DATABASE):
        update_metastore_views(release, database)
    return release


def _reset_streams(draft: Draft, enrollment_files: Sequence[str] = ()) -> None:
    ENROLLMENT_FILE_TRACKER.restart(draft, enrollment_files)
    CHANGE_FILE_TRACKER.restart(draft)
    draft.drop(SYNCED_CHANGES)


def _read_archived_rows(release: Release, dimension: Dimension) -> DataFrame:
    """Read the merged snapshots from the archive, keeping only the last one loaded for each timestamp."""
    release_by_time = LoadRecord.of(release, dimension.table).deliveries
    entries = (
        {"loaded_at": timestamp, "release": number}
        for timestamp, number in release_by_time.items()
    )
    snapshot_keys = literal_table(
        release.spark, entries, "loaded_at string, release int"
    )
    join_keys = F.broadcast(
        snapshot_keys.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    )
    return (
        release.read(dimension.archive.name)
        .join(join_keys, join_keys.columns, "left_semi")
        .drop("release")
    )


def _get_fact_key_lookups(draft: Draft) -> dict[Dimension, DataFrame]:
    """Return a lookup per dimension from each natural key a fact may reference to its current surrogate key.

    Any student or instructor ever loaded is eligible. A course must be in the staged export, which also supplies
    its credits, and its facts are written once per occurrence of its staged row (``copies``).
    """
    return {
        dim: _get_course_keys(draft) if dim is COURSE else _get_current_keys(draft, dim)
        for dim in FACT_DIMENSIONS
    }


def _get_current_keys(release: Release, dimension: Dimension) -> DataFrame:
    return (
        release.read(dimension.table.name)
        .filter(dimension.current)
        .select(dimension.key, dimension.surrogate_key)
    )


def _get_course_keys(draft: Draft) -> DataFrame:
    """Return the course key lookup, reused across batches until the course dimension or staging table changes."""
    source_folders = [
        part.folder
        for table in (COURSE.table, COURSES.staging)
        for part in draft.parts(table.name)
    ]
    if draft.state.get(COURSE_KEYS) != source_folders:
        staged_courses = members(draft.read(COURSES.staging.name), COURSE).selectExpr(
            "course_id", "credits", "copies"
        )
        draft.replace(
            COURSE_KEYS,
            staged_courses.join(_get_current_keys(draft, COURSE), "course_id"),
        )
        draft.state[COURSE_KEYS] = source_folders
    return draft.read(COURSE_KEYS)


def _get_rows_to_validate(draft: Draft, name: str, facts: DataFrame) -> DataFrame:
    """Return a table's rows for validation, filtering large unmodified tables to the rows ``facts`` reference."""
    rows = facts if name == FACTS.name else draft.read(name)
    if name == FACTS.name or draft.has_added(name) or fits_broadcast(rows):
        return rows
    return join_lookups(
        rows,
        Lookup(facts.select(rows.columns[0]).distinct(), rows.columns[0], "left_semi"),
    )
