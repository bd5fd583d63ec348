"""Persistent metastore views for BI tools, which use separate sessions and cannot access temporary views.

Each view reads a release's files, so nothing is copied and dropping a view deletes no data. The four summaries
are materialized in the same release as the facts, which avoids a fact table scan for each chart.
"""

from __future__ import annotations

from functools import partial

from rollbook.model import CALENDAR, FACT_DIMENSIONS, FACTS, WAREHOUSE_TABLES, Dimension
from rollbook.plans.reporting.dashboard import CHART_DATA, SUMMARIES
from rollbook.plans.reporting.star import ATTRIBUTES, CALENDAR_ATTRIBUTES
from rollbook.plans.reporting.views import FLAT_COLUMNS
from rollbook.session import run_concurrently
from rollbook.sources.filesystem import Folder
from rollbook.sources.literals import empty_query
from rollbook.sources.store import Release


def update_metastore_views(release: Release, database: str) -> None:
    """Expose the release's warehouse tables, eight reporting views and chart data as views in ``database``.

    The update is not atomic across views, but each view reads the files directly and so never mixes two releases.
    """
    queries = {
        **{
            name: _files(release, name)
            for name in (*(table.name for table in WAREHOUSE_TABLES), CHART_DATA)
        },
        **{
            f"vw_current_{dimension.roster.name}": _current_rows_sql(release, dimension)
            for dimension in FACT_DIMENSIONS
        },
        "vw_enrollment_fact": _denormalized_facts_sql(release),
        **{f"vw_{name}": _files(release, name) for name in SUMMARIES},
    }
    release.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    statements = (
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
        for name, query in queries.items()
    )
    run_concurrently(
        release.spark,
        (partial(release.spark.sql, statement) for statement in statements),
    )


def _files(release: Release, table_name: str) -> str:
    paths = (
        Folder(release.spark, release.store.data_path(part.folder)).uri()
        for part in release.parts(table_name)
    )
    scans = [f"SELECT * FROM parquet.{_quote_identifier(path)}" for path in paths]
    return " UNION ALL ".join(scans) or empty_query(release.read(table_name).schema)


def _current_rows_sql(release: Release, dimension: Dimension) -> str:
    columns = ", ".join([dimension.surrogate_key, *dimension.roster.columns])
    return f"SELECT {columns} FROM ({_files(release, dimension.table.name)}) WHERE {dimension.current}"


def _denormalized_facts_sql(release: Release) -> str:
    attributes_by_table = {
        CALENDAR: CALENDAR_ATTRIBUTES,
        **{dimension.table: ATTRIBUTES[dimension] for dimension in FACT_DIMENSIONS},
    }
    source_columns = {name: f"facts.{name}" for name in FLAT_COLUMNS} | {
        "enrollment_credits": "facts.credits"
    }
    joins = []
    for table, attributes in attributes_by_table.items():
        source_columns |= {
            name: f"{table.name}.{column}" for name, column in attributes.items()
        }
        joins.append(
            f"JOIN ({_files(release, table.name)}) AS {table.name} USING ({table.key})"
        )
    columns = ", ".join(f"{source_columns[name]} AS {name}" for name in FLAT_COLUMNS)
    return f"SELECT {columns} FROM ({_files(release, FACTS.name)}) AS facts {' '.join(joins)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
