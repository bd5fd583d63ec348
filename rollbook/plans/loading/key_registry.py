"""Durable surrogate keys: one permanent integer key per natural key, regardless of attribute changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import DATE, LONG, TEXT, Dimension, Table
from rollbook.operators.numbering import number_rows
from rollbook.plans.loading.steps import write_table
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.store import Release, Store


def registry_table(dimension: Dimension) -> Table:
    surrogate_key = f"{dimension.role}_key"
    return Table(
        f"{surrogate_key}s",
        {dimension.key: TEXT, surrogate_key: LONG, "first_extract_date": DATE},
        required=(dimension.key, surrogate_key),
    )


def assign_surrogate_keys(df: DataFrame, store: Store, dimension: Dimension) -> Release:
    """Assign sequential surrogate keys, in natural key order, to ids that are not yet in the registry.

    ``df`` is a roster or its dated extracts. Each extract is treated as a separate load, oldest first.
    """
    table = registry_table(dimension)
    natural_key, surrogate_key, first_date_col = table.columns
    draft = store.draft()
    draft.create(table.name, table.schema)

    date_expr = "extract_date" if "extract_date" in df.columns else "date(NULL)"
    ids = (
        df.filter(f"{natural_key} IS NOT NULL")
        .groupBy(natural_key)
        .agg(F.expr(f"min({date_expr}) AS {first_date_col}"))
    )
    new_ids = ids.join(draft.read(table.name), natural_key, "left_anti")
    with scratch_scope(store.spark):
        new_entries = number_rows(
            new_ids,
            surrogate_key,
            after=draft.row_count(table.name),
            order_by=[first_date_col, natural_key],
        )
        write_table(draft, table, new_entries, append=True)
    return draft.publish()
