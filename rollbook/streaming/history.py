"""SCD Type 2 history built from a stream of dated extracts that may arrive out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import AUDIT_COLUMNS, VALIDITY_COLUMNS, Dimension, Table
from rollbook.operators.constraints import UniqueKey, validate_keys
from rollbook.operators.screening import Snapshots
from rollbook.operators.versions import (
    close_versions,
    open_versions,
    build_version_history,
)
from rollbook.plans.loading.steps import write_table
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Release, Store
from rollbook.streaming.sink import StoreSink


def history_table(dimension: Dimension) -> Table:
    """Return the history table definition, keyed by natural key and ``effective_date``.

    There is no surrogate key because a late-arriving extract can invalidate a version.
    """
    column_types = {**dimension.roster.types, **VALIDITY_COLUMNS, **AUDIT_COLUMNS}
    return Table(f"{dimension.role}_history", column_types, dimension.roster.required)


def create_history_sink(store: Store, dimension: Dimension) -> StoreSink:
    """Create a sink that archives each extract and rebuilds the history from its extract date onward.

    An in-order extract is merged into the current versions only. A late-arriving extract is replayed together
    with all archived extracts dated after it.
    """
    archive_name = dimension.extracts.name
    table = history_table(dimension)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.create(table.name, table.schema)
        if not draft.append(archive_name, batch_df):
            return
        if draft.row_count(table.name):
            (start_date,) = (
                draft.read_added(archive_name).agg(F.min("extract_date")).first()
            )
            versions_df = _replay_extracts(
                draft.read(table.name), draft.read(archive_name), start_date, dimension
            )
        else:
            versions_df = build_version_history(draft.read(archive_name), dimension)
        write_table(draft, table, versions_df)
        validate_keys(
            {table.name: draft.read(table.name)},
            [UniqueKey(table.name, dimension.key, where="is_current")],
        )

    return StoreSink(store, table.name, process_batch)


def read_history(release: Release, dimension: Dimension) -> DataFrame:
    """Return the dimension's SCD Type 2 versions with their validity columns."""
    return release.read(history_table(dimension).name).selectExpr(
        *dimension.roster.columns, *VALIDITY_COLUMNS
    )


def _replay_extracts(
    versions_df: DataFrame,
    extracts_df: DataFrame,
    start_date: date,
    dimension: Dimension,
) -> DataFrame:
    """Roll the history back to before ``start_date``, then reapply the extracts from that date onward."""
    retained_df = _roll_back_versions(versions_df, start_date)
    snapshots = Snapshots.dated(extracts_df.filter(F.col("extract_date") >= start_date))
    new_df = materialize(open_versions(snapshots, dimension, retained_df), "versions")
    return close_versions(retained_df, new_df, dimension).unionByName(
        new_df, allowMissingColumns=True
    )


def _roll_back_versions(versions_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the versions as they were before the extract for ``cutoff_date`` was applied."""
    expired_before_cutoff = F.col("expiry_date") < cutoff_date
    return versions_df.filter(F.col("effective_date") < cutoff_date).withColumns(
        {
            "expiry_date": F.when(expired_before_cutoff, F.col("expiry_date")),
            "is_current": F.when(expired_before_cutoff, False).otherwise(True),
            "updated_at": F.when(expired_before_cutoff, F.col("updated_at")).otherwise(
                F.col("created_at")
            ),
        }
    )
