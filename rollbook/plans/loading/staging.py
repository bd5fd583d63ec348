"""Standalone staging from CSV files, where errors fail the load, or from raw records, where they are quarantined."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import ConstraintViolation
from rollbook.model import CSV_RECORDS, EXPORTS, BOOLEAN, LONG, TEXT, Table
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import union_all
from rollbook.plans.loading import steps
from rollbook.session import run_concurrently
from rollbook.sources.csv_records import IS_DATA_RECORD, parse_records
from rollbook.sources.csv_split import count_records, read_and_validate_records
from rollbook.sources.exports import Exports
from rollbook.sources.literals import empty_table
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.store import Draft, Release, Store

MALFORMED_RECORDS = "rejected_csv_records"
FILE_LOAD_STATUS = Table(
    "csv_file_verdicts",
    {
        "file_name": TEXT,
        "entity": TEXT,
        "source_records": LONG,
        "loaded": BOOLEAN,
        "staged_rows": LONG,
        "first_bad_record": LONG,
        "reason": TEXT,
    },
)


def stage_exports(
    exports: Exports, store: Store, source_counts: Mapping[str, int] | None = None
) -> Release:
    """Overwrite the five staging tables, publishing only if each row count matches its source.

    ``source_counts`` maps table names to the row counts reported by the source system. If omitted, the source
    rows are counted in a separate pass over the files.
    """
    draft = store.draft()

    def stage_and_reconcile(table: Table) -> None:
        actual = steps.stage(draft, exports, table).count()
        expected = (
            exports.count(table) if source_counts is None else source_counts[table.name]
        )
        if actual != expected:
            raise ConstraintViolation(
                f"{table.staging.name} has {actual} rows, but its source has {expected}"
            )

    run_concurrently(
        store.spark, (partial(stage_and_reconcile, table) for table in EXPORTS)
    )
    return draft.publish()


def stage_files(paths: Mapping[Table, str], store: Store) -> Release:
    """Overwrite the five staging tables with the CSV files under ``paths``, loading each file all-or-nothing.

    The ``FILE_LOAD_STATUS`` table records whether each file was ``loaded`` and, if not, its ``first_bad_record``
    and ``reason``. Nothing is published if a loaded file's staged row count differs from an independent count of
    its records. A table without a path is staged empty.
    """
    draft = store.draft()
    for table in EXPORTS:
        draft.drop(table.staging.name)
        draft.create(table.staging.name, table.schema)
    with scratch_scope(store.spark):
        statuses = run_concurrently(
            store.spark,
            (partial(_stage_valid_files, draft, *item) for item in paths.items()),
        )
        draft.replace(
            FILE_LOAD_STATUS.name,
            union_all([empty_table(store.spark, FILE_LOAD_STATUS.schema), *statuses]),
        )
    if (
        mismatch := draft.read(FILE_LOAD_STATUS.name)
        .filter("loaded AND NOT staged_rows <=> source_records")
        .first()
    ):
        raise ConstraintViolation(
            f"staged {mismatch.staged_rows} of {mismatch.source_records} rows of {mismatch.file_name}"
        )
    return draft.publish()


def stage_records(records: DataFrame, store: Store) -> Release:
    """Overwrite the five staging tables with the valid raw CSV records and quarantine the malformed ones.

    Staged rows keep their ``file_name`` and ``record_no`` for lineage back to the source record.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        parsed = run_concurrently(
            store.spark,
            (partial(_parse_and_materialize, records, table) for table in EXPORTS),
        )
        malformed = union_all(
            df.filter("reason IS NOT NULL").select(*CSV_RECORDS.columns, "reason")
            for df in parsed
        )
        tasks = [
            partial(_stage_valid_records, draft, df, table)
            for df, table in zip(parsed, EXPORTS)
        ]
        run_concurrently(
            store.spark, [*tasks, partial(draft.replace, MALFORMED_RECORDS, malformed)]
        )
    return draft.publish()


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return every record that would fail a strict load, with its ``reason``."""
    validated = union_all(
        parse_records(records, table).select(*CSV_RECORDS.columns, "reason")
        for table in EXPORTS
    )
    return validated.filter("reason IS NOT NULL")


def reconcile_records(records: DataFrame, release: Release) -> DataFrame:
    """Compare each file's source record count with its row count in the staging tables."""
    data_records = records.filter(IS_DATA_RECORD).filter(
        F.col("entity").isin([table.name for table in EXPORTS])
    )
    received = data_records.selectExpr("file_name", "entity", "false AS staged")
    staged = [
        release.read(table.staging.name).selectExpr(
            "file_name", f"'{table.name}' AS entity", "true AS staged"
        )
        for table in EXPORTS
    ]
    by_file = union_all([received, *staged]).groupBy("file_name", "entity")
    counts = by_file.agg(
        F.expr("count_if(NOT staged) AS source_records"),
        F.expr("count_if(staged) AS staged_rows"),
    )
    return counts.selectExpr(
        "*",
        "source_records - staged_rows AS rejected_records",
        "source_records = staged_rows AS reconciled",
    )


def _parse_and_materialize(records: DataFrame, table: Table) -> DataFrame:
    """Parse and materialize the table's records, keeping ``raw_text`` only for malformed ones."""
    parsed = parse_records(records, table).withColumn(
        "raw_text", F.expr("if(reason IS NULL, NULL, raw_text)")
    )
    return materialize(parsed, "csv-records")


def _stage_valid_records(draft: Draft, parsed: DataFrame, table: Table) -> None:
    valid_records = parsed.filter("reason IS NULL")
    draft.replace(
        table.staging.name,
        valid_records.selectExpr(*table.columns, "file_name", "record_no"),
    )


def _stage_valid_files(draft: Draft, table: Table, path: str) -> DataFrame:
    records = materialize(
        read_and_validate_records(draft.spark, path, table).drop("raw_text"),
        "csv-records",
    )
    error_aggs = (
        F.expr("min(struct(record_no, reason)) AS fault"),
        F.expr("bool_or(reason = 'quoting') AS is_broken"),
    )
    rejected = materialize(
        records.filter("reason IS NOT NULL").groupBy("file_name").agg(*error_aggs),
        "refused-files",
    )
    _stage_valid_records(
        draft, join_lookups(records, Lookup(rejected, "file_name", "left_anti")), table
    )

    written = draft.read(table.staging.name).groupBy("file_name").count()
    file_stats = (
        count_records(draft.spark, path)
        .join(rejected, "file_name", "left")
        .join(written, "file_name", "left")
    )
    return file_stats.selectExpr(
        *(
            "file_name",
            f"'{table.name}' AS entity",
            "if(is_broken, NULL, source_records) AS source_records",
        ),
        *("fault IS NULL AS loaded", "coalesce(count, 0) AS staged_rows"),
        *("fault.record_no AS first_bad_record", "fault.reason"),
    )
