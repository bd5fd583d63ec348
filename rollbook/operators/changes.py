"""Change data capture (CDC): compact a log of inserts, updates and deletes, and apply it to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.lookup import Lookup, join_lookups

IS_DELETE = "op = 'D'"
CHANGE_ORDER = ("changed_at", "change_id")


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null key by ``changed_at``, breaking ties by highest ``change_id``.

    Deletes are kept as tombstones, so the result can be compacted again with further changes in any arrival order.
    """
    fields = [
        *CHANGE_ORDER,
        *(name for name in changes.columns if name not in (key, *CHANGE_ORDER)),
    ]
    latest = (
        changes.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr(f"max(struct({', '.join(fields)})) AS last"))
    )
    return latest.select(key, "last.*")


def filter_newer_changes(latest: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``latest`` newer than any change ``applied`` to their key. Both have one row per key."""
    position_expr = f"struct({', '.join(CHANGE_ORDER)})"
    applied_positions = applied.selectExpr(key, f"{position_expr} AS applied_position")
    return join_lookups(
        latest,
        Lookup(
            applied_positions, key, "left_anti", f"applied_position >= {position_expr}"
        ),
    )


def apply_changes(target: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to ``target``, replacing or removing all existing rows of each changed key.

    ``latest`` has one change per key. In ``target`` and the result, ``last_change_id`` identifies the change that
    produced each row.
    """
    unchanged = join_lookups(target, Lookup(latest.select(key), key, "left_anti"))
    upserts = latest.filter(f"NOT {IS_DELETE}").withColumnRenamed(
        "change_id", "last_change_id"
    )
    return upserts.selectExpr(*target.columns).unionByName(unchanged)
