"""Streaming job entry points. Each processes the files in an export directory and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.defaults import PERIOD, RUN_TIME
from rollbook.model import FACT_DIMENSIONS
from rollbook.plans.loading import steps
from rollbook.plans.loading.warehouse import load_warehouse
from rollbook.sources.exports import Exports
from rollbook.sources.store import Store
from rollbook.streaming import jobs


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions, append facts from the enrollment stream, and return the facts with their natural keys."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    draft = steps.begin_load(store)
    steps.load_dimensions(draft, exports, RUN_TIME, PERIOD, FACT_DIMENSIONS)
    steps.publish_checked(draft)
    return jobs.FACT_APPEND.catch_up(exports, store)


def stream_warehouse_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, apply the CDC stream to the fact table, and return the stored course summary."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    load_warehouse(exports, store, RUN_TIME)
    return jobs.WAREHOUSE_SYNC.catch_up(exports, store)


def stream_department_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate department totals and grade bands from the enrollment stream."""
    return jobs.DEPARTMENT_SUMMARY.catch_up(
        Exports(spark, folder), Store.scratch(spark, "dashboard")
    )


def stream_scd2_students(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 student history from extracts that may arrive out of order."""
    return jobs.STUDENT_HISTORY.catch_up(
        Exports(spark, folder), Store.scratch(spark, "history")
    )


def stream_enrollment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the CDC stream and return the current portal enrollments."""
    return jobs.PORTAL_ENROLLMENTS.catch_up(
        Exports(spark, folder), Store.scratch(spark, "portal")
    )


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sign-ups, updates and withdrawals in the deduplicated CDC stream."""
    return jobs.DAILY_ACTIVITY.catch_up(
        Exports(spark, folder), Store.scratch(spark, "portal")
    )


def stream_grading_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay between each sign-up in the CDC stream and its first grade."""
    return jobs.GRADING_DELAY.catch_up(
        Exports(spark, folder), Store.scratch(spark, "portal")
    )
