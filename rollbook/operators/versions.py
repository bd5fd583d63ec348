"""Slowly changing dimension (SCD) merges of incoming snapshots into a stored dimension.

Each snapshot is a full roster export with a ``loaded_at`` timestamp. Any number of snapshots is merged in one pass,
with the same result, including surrogate keys, as merging them sequentially. Missing or rejected ids are left
unchanged. Validation runs first, so each window partition holds at most one row per snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.comparison import tracked_attributes_struct
from rollbook.functions.dates import timestamp_literal
from rollbook.model import Dimension
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.numbering import number_rows
from rollbook.operators.screening import Snapshots
from rollbook.operators.sizing import materialize_if_large


def changed_rows(
    deliveries: Snapshots, dimension: Dimension, stored: DataFrame | None = None
) -> DataFrame:
    """Return the valid rows that have a new id or differ from the id's previous row, whether incoming or ``stored``.

    The ``state`` struct holds each row's tracked attributes, and ``previous_state`` holds their prior values.
    """
    key = dimension.key
    state = tracked_attributes_struct(dimension)
    df = deliveries.accepted(dimension).withColumn("state", state)
    previous_state = f"lag(state) OVER (PARTITION BY {key} ORDER BY loaded_at)"
    if stored is not None:
        # A single snapshot is already partitioned by id after validation, so this join only shuffles the stored side.
        df = df.join(
            stored.filter(dimension.current).select(key, state.alias("stored_state")),
            key,
            "left",
        )
        previous_state = f"coalesce({previous_state}, stored_state)"
    return df.selectExpr("*", f"{previous_state} AS previous_state").filter(
        "state IS DISTINCT FROM previous_state"
    )


def open_versions(
    deliveries: Snapshots, dimension: Dimension, stored: DataFrame | None = None
) -> DataFrame:
    """Build new versions from the snapshots, with validity and audit columns but no surrogate key yet.

    A version is valid from ``effective_date`` (inclusive) to ``expiry_date`` (exclusive). ``is_first`` marks the
    earliest new version of each id.
    """
    window = f"OVER (PARTITION BY {dimension.key} ORDER BY loaded_at)"
    return changed_rows(deliveries, dimension, stored).selectExpr(
        *dimension.roster.columns,
        "date(loaded_at) AS effective_date",
        f"date(lead(loaded_at) {window}) AS expiry_date",
        f"lead(loaded_at) {window} IS NULL AS is_current",
        "true AS is_active",
        "loaded_at AS created_at",
        f"coalesce(lead(loaded_at) {window}, loaded_at) AS updated_at",
        f"lag(loaded_at) {window} IS NULL AS is_first",
    )


def assign_surrogate_keys(
    versions: DataFrame, dimension: Dimension, last_key: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys after ``last_key``, ordered by load time and then id."""
    # A global sort reads its input twice, the first time to sample range boundaries.
    versions = materialize_if_large(versions, "versions")
    return number_rows(
        versions,
        dimension.surrogate_key,
        after=last_key,
        order_by=["created_at", dimension.key],
    )


def close_versions(
    stored: DataFrame, new_versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return all stored versions, expiring current ones superseded by ``new_versions`` and setting ``is_updated``."""
    successors = new_versions.filter("is_first").selectExpr(
        dimension.key, "created_at AS closed_at"
    )
    current = join_lookups(
        stored.filter("is_current"), Lookup(successors, dimension.key, "left")
    )
    updates = {
        "expiry_date": F.expr("date(closed_at)"),
        "is_current": F.isnull("closed_at"),
        "updated_at": F.coalesce("closed_at", "updated_at"),
        "is_updated": F.isnotnull("closed_at"),
    }
    history = stored.filter("NOT is_current").selectExpr("*", "false AS is_updated")
    return history.unionByName(current.withColumns(updates).drop("closed_at"))


def merge_with_history(
    stored: DataFrame, deliveries: Snapshots, dimension: Dimension, last_key: int
) -> DataFrame:
    """Apply an SCD Type 2 merge: expire changed versions and insert new ones with surrogate keys after ``last_key``.

    ``is_updated`` marks the stored rows that were expired.
    """
    new_versions = assign_surrogate_keys(
        open_versions(deliveries, dimension, stored), dimension, last_key
    )
    inserts = new_versions.selectExpr(*stored.columns, "false AS is_updated")
    return close_versions(stored, new_versions, dimension).unionByName(inserts)


def merge_in_place(
    stored: DataFrame, deliveries: Snapshots, dimension: Dimension, last_key: int
) -> DataFrame:
    """Apply an SCD Type 1 upsert: overwrite changed rows and insert new ids with surrogate keys after ``last_key``.

    ``is_updated`` marks the stored rows that were overwritten.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    merged = stored.join(
        _get_latest_changes(deliveries, dimension, stored), key, "full"
    ).selectExpr(
        f"{surrogate_key} AS known_key",
        key,
        *(
            f"if(latest IS NULL, {name}, latest.{name}) AS {name}"
            for name in dimension.attributes
        ),
        "coalesce(is_active, true) AS is_active",
        "coalesce(created_at, first_loaded_at) AS created_at",
        "coalesce(latest.loaded_at, updated_at) AS updated_at",
        f"{surrogate_key} IS NOT NULL AND latest IS NOT NULL AS is_updated",
    )
    return _fill_missing_keys(merged, dimension, last_key)


def retell(
    stored: DataFrame,
    delivered: DataFrame,
    since: datetime,
    dimension: Dimension,
    last_key: int,
) -> DataFrame:
    """Rebuild the dimension after a late-arriving snapshot dated ``since`` by replaying ``delivered`` rows in order.

    Every stored row keeps its surrogate key, even if its version is backdated, so facts that reference it stay
    valid. ``is_updated`` marks the stored rows whose timestamps changed.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    columns = dimension.roster.columns
    existing = stored.selectExpr(
        key, f"struct({surrogate_key} AS sk, created_at, updated_at) AS known"
    )
    if dimension.keeps_history:
        # Use the stored versions instead of replaying the snapshots that precede the late one.
        baseline = stored.filter(F.col("created_at") < timestamp_literal(since)).filter(
            "is_current OR updated_at > created_at"
        )
        replayed = delivered.filter(
            F.col("loaded_at") >= timestamp_literal(since)
        ).select(*columns, "loaded_at")
        versions = open_versions(
            Snapshots.stamped(replayed.union(baseline.select(*columns, "created_at"))),
            dimension,
        )
        combined = versions.unionByName(
            existing.withColumn("created_at", F.col("known.created_at")),
            allowMissingColumns=True,
        )
        # Reuse the key of the stored version with the same start time or, failing that, one starting within this version.
        next_existing = f"lead(known) OVER (PARTITION BY {key} ORDER BY created_at, known.sk DESC NULLS FIRST)"
        matched = combined.withColumn("known", F.expr(next_existing)).filter(
            "is_current IS NOT NULL"
        )
    else:
        changes = _get_latest_changes(Snapshots.stamped(delivered), dimension).join(
            existing, key, "left"
        )
        matched = changes.selectExpr(
            *(key, "known", "latest.*", "true AS is_active"),
            *("first_loaded_at AS created_at", "latest.loaded_at AS updated_at"),
        )
    is_updated = "coalesce(known.created_at <> created_at OR known.updated_at <> updated_at, false) AS is_updated"
    rebuilt = matched.selectExpr(
        "known.sk AS known_key", *dimension.table.columns[1:], is_updated
    )
    return _fill_missing_keys(
        materialize_if_large(rebuilt, "versions"), dimension, last_key
    )


def build_version_history(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the full version history from dated roster extracts, without assigning surrogate keys or persisting it."""
    return open_versions(Snapshots.dated(extracts), dimension)


def current_rows(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current row for each id, without validity and audit columns."""
    return stored.filter(dimension.current).selectExpr(
        dimension.surrogate_key, *dimension.roster.columns
    )


def _get_latest_changes(
    deliveries: Snapshots, dimension: Dimension, stored: DataFrame | None = None
) -> DataFrame:
    latest = F.expr(
        f"max(struct(loaded_at, {', '.join(dimension.attributes)})) AS latest"
    )
    changes = changed_rows(deliveries, dimension, stored).groupBy(dimension.key)
    return changes.agg(F.expr("min(loaded_at) AS first_loaded_at"), latest)


def _fill_missing_keys(df: DataFrame, dimension: Dimension, last_key: int) -> DataFrame:
    """Use ``known_key`` as the surrogate key where present, and assign new keys after ``last_key`` otherwise."""
    sort_cols = ["created_at", dimension.key]
    numbered = number_rows(
        df, "new_key", after=last_key, order_by=sort_cols, where="known_key IS NULL"
    )
    surrogate_key = f"coalesce(known_key, new_key) AS {dimension.surrogate_key}"
    return numbered.selectExpr(surrogate_key, "* EXCEPT (known_key, new_key)")
