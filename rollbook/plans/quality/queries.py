"""Data quality report entry points for a folder of exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.defaults import RUN_TIME
from rollbook.model import ENROLLMENTS, EXPORTS, FACT_DIMENSIONS, FACT_REJECTS
from rollbook.operators.versions import build_version_history
from rollbook.plans.loading import steps, warehouse
from rollbook.plans.quality import audits, checks
from rollbook.session import run_concurrently
from rollbook.sources.exports import Exports
from rollbook.sources.store import Store


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each required column."""
    return checks.missing_values(Exports(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate IDs in each export, distinguishing exact duplicates from conflicting rows."""
    return checks.repeated_ids(Exports(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no match in the referenced roster."""
    return checks.unlisted_ids(Exports(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of length violations and the maximum observed length for each text column."""
    return checks.overlong_texts(Exports(spark, folder))


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate enrollments for the same student, course, instructor and date."""
    return checks.find_grain_violations(Exports(spark, folder).read(ENROLLMENTS))


def roster_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster IDs that would fail a strict load, each with its rejection reason."""
    return checks.find_invalid_roster_ids(Exports(spark, folder))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the five exports and reconcile source and staging row counts."""
    exports = Exports(spark, folder)
    draft = Store.scratch(spark, "staging").draft()
    run_concurrently(
        spark, (partial(steps.stage, draft, exports, table) for table in EXPORTS)
    )
    return audits.reconcile_staging(draft.publish(), exports)


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and count the total and current rows in its six tables."""
    store = Store.scratch(spark, "warehouse")
    return audits.count_table_rows(
        warehouse.load_warehouse(Exports(spark, folder), store, RUN_TIME)
    )


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the rejected enrollments, each with its rejection reason."""
    rejects = checks.find_invalid_enrollments(Exports(spark, folder))
    return Store.scratch(spark, "corrections").publish_table(FACT_REJECTS.name, rejects)


def linked_fact_count(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, reconcile them with the enrollments, and count the facts that join to all four dimensions."""
    exports = Exports(spark, folder)
    release = warehouse.load_fact_star(
        exports, Store.scratch(spark, "warehouse"), RUN_TIME
    )
    return audits.reconcile_facts(release, exports.read(ENROLLMENTS))


def scd_version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build each dimension's history from dated extracts and count IDs and total, current and historical versions."""
    exports = Exports(spark, folder)
    return audits.compute_version_stats(
        {
            dimension: build_version_history(
                exports.read(dimension.extracts), dimension
            )
            for dimension in FACT_DIMENSIONS
        }
    )
