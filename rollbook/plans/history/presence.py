"""Soft deletes: ids that no longer appear in the extracts are flagged as inactive and never removed."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import DATE, BOOLEAN, LONG, TEXT, Dimension, Table
from rollbook.plans.loading.steps import write_table
from rollbook.sources.literals import literal_table
from rollbook.sources.store import Release, Store


def presence_table(dimension: Dimension) -> Table:
    flag_types = {
        "first_seen": DATE,
        "last_seen": DATE,
        "is_active": BOOLEAN,
        "deactivated_on": DATE,
        "reactivations": LONG,
    }
    return Table(f"{dimension.role}_presence", {dimension.key: TEXT, **flag_types})


def update_presence_flags(
    extracts: DataFrame, store: Store, dimension: Dimension
) -> Release:
    """Incrementally update the stored flags from extracts whose dates have not been processed yet.

    Each extract deactivates the known ids missing from it and reactivates the inactive ids it contains. Any row
    marks its id as present, even one that fails dimension validation. The ids in each extract are also logged, so
    the flags can be recomputed from the log after a late-arriving extract.
    """
    table = presence_table(dimension)
    key = dimension.key
    draft = store.draft()
    draft.create(table.name, table.schema)
    processed_dates = draft.state.get(table.name, [])
    extracts = extracts.filter(
        ~F.col("extract_date").isin(
            [date.fromisoformat(day) for day in processed_dates]
        )
    )

    # Safe to collect: there is at most one load per calendar day, regardless of extract size.
    load_dates = sorted(
        str(day) for (day,) in extracts.select("extract_date").distinct().collect()
    )
    if not load_dates:
        return draft.publish()
    log_name, draft.state[table.name] = f"{dimension.role}_sightings", sorted(
        processed_dates + load_dates
    )
    draft.append(
        log_name,
        extracts.filter(f"{key} IS NOT NULL")
        .selectExpr(key, "extract_date AS last_seen")
        .distinct(),
    )
    presence_log = draft.read_added(log_name)
    existing_flags = draft.read(table.name)
    if processed_dates and load_dates[0] < processed_dates[-1]:
        presence_log, existing_flags, load_dates = (
            draft.read(log_name),
            existing_flags.limit(0),
            draft.state[table.name],
        )

    next_load_rows = (
        {"last_seen": day, "next_load": next_date}
        for day, next_date in pairwise([*load_dates, None])
    )
    next_loads = F.broadcast(
        literal_table(store.spark, next_load_rows, "last_seen date, next_load date")
    )

    # An interval is a date range in which an id was present, plus the next load date. A stored row is one interval.
    new_intervals = presence_log.join(next_loads, "last_seen").selectExpr(
        "*", "last_seen AS first_seen", "0L AS reactivations"
    )
    stored_intervals = existing_flags.selectExpr(
        "*", f"coalesce(deactivated_on, DATE '{load_dates[0]}') AS next_load"
    )
    intervals = new_intervals.unionByName(
        stored_intervals.select(new_intervals.columns)
    )
    reactivated_expr = f"first_seen > lag(next_load) OVER (PARTITION BY {key} ORDER BY first_seen) AS returned"
    flags = (
        intervals.selectExpr("*", reactivated_expr)
        .groupBy(key)
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("bool_or(next_load IS NULL) AS is_active"),
            F.expr("max_by(next_load, last_seen) AS deactivated_on"),
            F.expr("sum(reactivations) + count_if(returned) AS reactivations"),
        )
    )
    write_table(draft, table, flags)
    return draft.publish()
