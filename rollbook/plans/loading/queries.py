"""Predefined load queries. Each runs in a new warehouse in the shared checkpoint folder and returns its output."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.defaults import PERIOD, RUN_TIME
from rollbook.model import (
    COURSE,
    CSV_RECORDS,
    DEPARTMENT,
    DIMENSIONS,
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
    FACTS,
    INSTRUCTOR,
    STUDENT,
    STUDENTS,
    UNDATED_FACTS,
    Dimension,
)
from rollbook.operators.calendar import build_covering_calendar
from rollbook.operators.screening import Snapshots
from rollbook.plans.loading import (
    change_merge,
    key_registry,
    migration,
    staging,
    steps,
    strict,
    warehouse,
)
from rollbook.plans.quality import audits
from rollbook.plans.reporting.star import PublishedStar
from rollbook.sources.csv_records import parse_records
from rollbook.sources.exports import Exports
from rollbook.sources.store import Release, Store


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five exports into an empty warehouse and return stored and rejected row counts per table."""
    release = warehouse.load_warehouse(
        Exports(spark, folder), Store.scratch(spark, "warehouse"), RUN_TIME
    )
    return warehouse.load_report(release).select(
        "table_name", "row_count", "rejected_rows"
    )


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run today's load on a backfilled warehouse and return total, inserted and updated row counts per table."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    history = warehouse.backfill_history(exports, store)
    release = warehouse.load_warehouse(exports, store, _get_roster_run_time(history))
    change_counts = warehouse.load_report(release).select(
        "table_name", "inserted_rows", "updated_rows"
    )
    return audits.count_table_rows(release).join(change_counts, "table_name")


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load after the dimensions and resume it; return published row counts before, between and after."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    warehouse.reset_warehouse(store)
    before = warehouse.backfill_history(exports, store)
    run_time = _get_roster_run_time(before)
    warehouse.prepare_load(exports, store, run_time)
    stopped = store.latest()
    warehouse.load_warehouse(exports, store, run_time)
    return audits.count_current_rows_by_release(
        rows_before=before, rows_stopped=stopped, rows_after=store.latest()
    )


def warehouse_rerun_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check idempotency by loading the same exports on consecutive days and counting the rows that differ."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    first_release = warehouse.load_warehouse(exports, store, RUN_TIME)
    second_release = warehouse.load_warehouse(
        exports, store, RUN_TIME + timedelta(days=1)
    )
    return audits.compare_releases(first_release, second_release)


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Reset and reload a warehouse that has student history, and return the resulting row counts and key ranges."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    warehouse.backfill_history(exports, store, [STUDENT])
    reset_counts = audits.count_current_rows_by_release(
        rows_after_reset=warehouse.reset_warehouse(store)
    )
    release = warehouse.load_warehouse(exports, store, RUN_TIME)
    return reset_counts.join(
        audits.get_key_ranges(release, [*(dim.table for dim in DIMENSIONS), FACTS]),
        "table_name",
    )


def strict_roster_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each dated extract all-or-nothing, and return its load status and the roster's resulting id count."""
    release = strict.load_extracts_strictly(
        Exports(spark, folder), Store.scratch(spark, "warehouse")
    )
    return strict.strict_load_report(release)


def scd1_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 1 department dimension from all dated extracts, keeping the latest name per id."""
    return _build_dimension_from_extracts(spark, folder, DEPARTMENT)


def scd2_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 course dimension from all dated extracts, tracking name, credits and department."""
    return _build_dimension_from_extracts(spark, folder, COURSE)


def scd2_instructors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 instructor dimension from all dated extracts, tracking name and department."""
    return _build_dimension_from_extracts(spark, folder, INSTRUCTOR)


def scd2_students(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 student dimension from all dated extracts, tracking all attributes except birth date."""
    return _build_dimension_from_extracts(spark, folder, STUDENT)


def scd2_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student versions expired by merging today's roster, with their post-merge values."""
    before, after = _get_students_before_and_after_merge(spark, folder)
    return after.filter("NOT is_current").join(
        before.filter("is_current"), STUDENT.surrogate_key, "left_semi"
    )


def scd2_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student versions inserted by merging today's roster, with the next surrogate keys in sequence."""
    before, after = _get_students_before_and_after_merge(spark, folder)
    return after.join(before, STUDENT.surrogate_key, "left_anti")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension covering every day of each year that has a dated enrollment."""
    return build_covering_calendar(
        Exports(spark, folder).read(ENROLLMENTS), "enrollment_date"
    )


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact table and return it with the natural keys joined from the dimensions."""
    release = warehouse.load_fact_star(
        Exports(spark, folder), Store.scratch(spark, "warehouse"), RUN_TIME
    )
    natural_keys = [dim.key for dim in (STUDENT, COURSE, INSTRUCTOR)]
    return (
        PublishedStar(release)
        .facts(*natural_keys)
        .selectExpr(*FACTS.columns, *natural_keys)
    )


def date_key_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill date keys, treating the enrollments as a legacy fact table. Quarantined rows have a null key."""
    store = Store.scratch(spark, "warehouse")
    migration.register_legacy_facts(
        Exports(spark, folder).path(ENROLLMENTS), ENROLLMENTS, store
    )
    release = migration.backfill_date_keys(store, PERIOD)
    return release.read(FACTS.name).unionByName(release.read(UNDATED_FACTS))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to student ids from the dated extracts, then today's roster, and return the mapping."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "keys")
    key_registry.assign_surrogate_keys(exports.read(STUDENT.extracts), store, STUDENT)
    release = key_registry.assign_surrogate_keys(exports.read(STUDENTS), store, STUDENT)
    return release.read(key_registry.registry_table(STUDENT).name)


def enrollment_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the full change log into the stored enrollments and return the result."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "enrollments")
    change_merge.bootstrap_enrollments(exports.path(ENROLLMENTS), store)
    result = change_merge.merge_changes(exports.read(ENROLLMENT_CHANGES), store)
    return result.release.read(change_merge.MERGED_ENROLLMENTS.name)


def csv_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw CSV records and reconcile source and staged row counts per file."""
    records = Exports(spark, folder).read(CSV_RECORDS)
    return staging.reconcile_records(
        records, staging.stage_records(records, Store.scratch(spark, "staging"))
    )


def csv_scan_students(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed raw student records as typed rows, with their file name and record number."""
    parsed = parse_records(Exports(spark, folder).read(CSV_RECORDS), STUDENTS)
    return parsed.filter("reason IS NULL").selectExpr(
        "file_name", "record_no", *STUDENTS.columns
    )


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed raw records with their rejection reasons."""
    return staging.find_malformed_records(Exports(spark, folder).read(CSV_RECORDS))


def _build_dimension_from_extracts(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    release = warehouse.backfill_history(
        Exports(spark, folder), Store.scratch(spark, "warehouse"), [dimension]
    )
    return release.read(dimension.table.name)


def _get_students_before_and_after_merge(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the backfilled student dimension before and after merging today's roster."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    history = warehouse.backfill_history(exports, store, [STUDENT])
    draft = store.draft()
    steps.merge_dimension(
        draft,
        STUDENT,
        Snapshots.single(exports.read(STUDENTS), _get_roster_run_time(history)),
    )
    return history.read(STUDENT.table.name), steps.publish_checked(draft).read(
        STUDENT.table.name
    )


def _get_roster_run_time(history: Release) -> datetime:
    """Return a run time that orders today's rosters last, even if an extract is dated after ``RUN_TIME``."""
    return max(RUN_TIME, steps.last_change(history))
