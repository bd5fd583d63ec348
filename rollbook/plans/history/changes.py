"""Reports on historical and pending changes to dimension members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.comparison import tracked_attributes_struct
from rollbook.model import Dimension
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import union_all
from rollbook.operators.screening import Snapshots, validate_dimension_rows
from rollbook.operators.versions import changed_rows


def detect_changes(
    roster: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a load of ``roster``, returning each id's ``action`` and, for new versions, the ``changed_columns``.

    The actions are ``absent``, ``rejected``, ``insert``, ``new_version`` and ``unchanged``.
    """
    key = dimension.key
    attributes = tracked_attributes_struct(dimension)
    incoming = validate_dimension_rows(
        roster.filter(f"{key} IS NOT NULL"), dimension
    ).select(key, attributes.alias("new"), "reason")
    current = versions.filter(dimension.current).select(key, attributes.alias("old"))
    action_expr = """
        CASE
            WHEN new IS NULL THEN 'absent'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN old IS NULL THEN 'insert'
            WHEN new <> old THEN 'new_version'
            ELSE 'unchanged'
        END
    """
    diff_exprs = ", ".join(
        f"if(new.{name} <=> old.{name}, NULL, '{name}')" for name in dimension.tracked
    )
    return incoming.join(current, key, "full").selectExpr(
        key,
        f"{action_expr} AS action",
        f"if(action = 'new_version', concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
    )


def audit_trail(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per tracked attribute change, with its date and the old and new values as strings.

    Empty strings are reported as null.
    """
    changes = changed_rows(Snapshots.dated(extracts), dimension).filter(
        "previous_state IS NOT NULL"
    )
    stack_args = ", ".join(
        f"'{name}', string(previous_state.{name}), string(state.{name})"
        for name in dimension.tracked
    )
    return changes.selectExpr(
        dimension.key,
        "date(loaded_at) AS changed_on",
        f"stack({len(dimension.tracked)}, {stack_args}) AS (column_name, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")


def department_transfers(extracts: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Count transfers and distinct people by role, source department and destination department."""
    changes = union_all(
        changed_rows(Snapshots.dated(df), dimension)
        .filter("previous_state IS NOT NULL")
        .selectExpr(
            f"'{dimension.role}' AS role",
            "previous_state.department_id AS from_department_id",
            "state.department_id AS to_department_id",
            f"{dimension.key} AS person",
        )
        for dimension, df in extracts.items()
    )
    transfers = changes.filter("from_department_id IS DISTINCT FROM to_department_id")
    return transfers.groupBy("role", "from_department_id", "to_department_id").agg(
        F.expr("count(*) AS transfers"), F.expr("count(DISTINCT person) AS people")
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter versions or extract rows to ``ids``, a single-column DataFrame that may be large and have duplicates."""
    return join_lookups(
        df, Lookup(ids.toDF(dimension.key).distinct(), dimension.key, "left_semi")
    )
