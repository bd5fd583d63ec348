"""Audits of published releases. Counts come from the stored files rather than the metrics reported by a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.model import (
    CALENDAR,
    EXPORTS,
    FACT_DIMENSIONS,
    FACT_REJECTS,
    FACTS,
    STAGING_TABLES,
    STAR_TABLES,
    Dimension,
    Table,
)
from rollbook.operators.constraints import find_key_violations
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import compare_row_counts, sum_by, union_all
from rollbook.plans.loading.steps import WAREHOUSE_KEYS, LoadRecord
from rollbook.session import run_concurrently
from rollbook.sources.exports import Exports
from rollbook.sources.literals import literal_table
from rollbook.sources.store import Release

# These columns are regenerated on every load, so they are excluded from change detection.
_VOLATILE_COLUMNS = {FACTS: ("enrollment_sk", "created_at")}


def count_table_rows(release: Release) -> DataFrame:
    """Count the total and current rows in each warehouse table."""
    table_dfs = [
        _read_with_table_name(
            release,
            table,
            "1 AS total_rows",
            f"{_current_flag_sql(table)} AS current_rows",
        )
        for table in STAR_TABLES
    ]
    return sum_by(
        ["table_name"],
        ["total_rows", "current_rows"],
        _build_table_names_df(release),
        *table_dfs,
    )


def count_current_rows_by_release(**releases: Release) -> DataFrame:
    """Count the current rows in each warehouse table, with one column per named release."""
    table_dfs = [
        _read_with_table_name(release, table, f"{_current_flag_sql(table)} AS {column}")
        for column, release in releases.items()
        for table in STAR_TABLES
    ]
    return sum_by(
        ["table_name"],
        list(releases),
        _build_table_names_df(next(iter(releases.values()))),
        *table_dfs,
    )


def get_key_ranges(release: Release, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and min and max surrogate key. Gapless keys run from 1 to the row count."""
    return union_all(
        _read_with_table_name(
            release,
            table,
            "count(*) AS row_count",
            f"min({table.key}) AS min_key",
            f"max({table.key}) AS max_key",
        )
        for table in tables
    )


def broken_keys(release: Release) -> DataFrame:
    """Return unique key and foreign key violations. The result is empty for a valid warehouse."""
    return find_key_violations(
        {table.name: release.read(table.name) for table in STAR_TABLES}, WAREHOUSE_KEYS
    )


def compare_releases(first: Release, second: Release) -> DataFrame:
    """Count each table's rows in both releases, and the ``changed_rows`` present in only one of them."""

    def compare_table(table: Table) -> DataFrame:
        before, after = (
            release.read(table.name).drop(*_VOLATILE_COLUMNS.get(table, ()))
            for release in (first, second)
        )
        return compare_row_counts(before, after).selectExpr(
            f"'{table.name}' AS table_name",
            "rows_before AS first_rows",
            "rows_after AS second_rows",
            "abs(rows_before - rows_after) AS changed_rows",
        )

    count_columns = ["first_rows", "second_rows", "changed_rows"]
    return sum_by(
        ["table_name"],
        count_columns,
        _build_table_names_df(first),
        *map(compare_table, STAR_TABLES),
    )


def reconcile_staging(release: Release, exports: Exports) -> DataFrame:
    """Compare export and staging table row counts. Exports are counted independently of the staging reader."""
    export_counts = run_concurrently(
        release.spark, (partial(exports.count, table) for table in EXPORTS)
    )
    rows = (
        {"table_name": table.name, "source_rows": row_count}
        for table, row_count in zip(STAGING_TABLES, export_counts)
    )
    source_counts = literal_table(
        release.spark, rows, "table_name string, source_rows bigint"
    )
    staged_counts = union_all(
        _read_with_table_name(release, table, "count(*) AS staged_rows")
        for table in STAGING_TABLES
    )
    return source_counts.join(staged_counts, "table_name").selectExpr(
        "*", "source_rows <=> staged_rows AS reconciled"
    )


def reconcile_facts(release: Release, enrollments: DataFrame) -> DataFrame:
    """Return one row reconciling the loaded ``enrollments`` and counting the facts that join to all four dimensions."""
    tables = [CALENDAR, *(dimension.table for dimension in FACT_DIMENSIONS)]
    lookups = [
        Lookup(
            release.read(table.name).selectExpr(table.key, f"true AS in_{table.name}"),
            table.key,
            "left",
        )
        for table in tables
    ]
    all_matched_expr = " AND ".join(f"in_{table.name}" for table in tables)
    return sum_by(
        [],
        ["staged_rows", "dropped_rows", "extra_rows", "fact_rows", "linked_rows"],
        enrollments.selectExpr("1 AS staged_rows"),
        release.read(FACT_REJECTS.name).selectExpr("1 AS dropped_rows"),
        release.spark.sql(
            f"SELECT {LoadRecord.of(release, FACTS).extra_rows}L AS extra_rows"
        ),
        join_lookups(release.read(FACTS.name), *lookups).selectExpr(
            "1 AS fact_rows", f"int({all_matched_expr}) AS linked_rows"
        ),
    )


def compute_version_stats(versions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Count IDs and total, current and historical versions per SCD2 dimension. Expect one current version per ID."""
    return union_all(
        df.selectExpr(
            f"'{dimension.table.name}' AS table_name",
            "count(*) AS total_versions",
            f"count(DISTINCT {dimension.key}) AS unique_ids",
            "count_if(is_current) AS current_versions",
            "count_if(NOT is_current) AS historical_versions",
        )
        for dimension, df in versions.items()
    )


def _read_with_table_name(release: Release, table: Table, *columns: str) -> DataFrame:
    return release.read(table.name).selectExpr(
        f"'{table.name}' AS table_name", *columns
    )


def _current_flag_sql(table: Table) -> str:
    return "int(is_current)" if "is_current" in table.columns else "1"


def _build_table_names_df(
    release: Release, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return one row per table name, so that empty tables still appear in reports."""
    return literal_table(
        release.spark,
        ({"table_name": table.name} for table in tables),
        "table_name string",
    )
