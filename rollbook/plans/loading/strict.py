"""All-or-nothing loading of dated roster extracts. One invalid row rejects its extract without blocking later ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.model import DIMENSIONS, EXTRACT_VERDICTS, Dimension
from rollbook.operators.rows import union_all
from rollbook.operators.screening import Snapshots, validate_dimension_rows
from rollbook.plans.loading import steps
from rollbook.session import run_concurrently
from rollbook.sources.exports import Exports
from rollbook.sources.literals import literal_table
from rollbook.sources.store import Draft, Release, Store

log = logging.getLogger(__name__)

_VALIDATION_RESULT_SCHEMA = (
    "roster string, extract_date date, broken_rule string, row_count bigint"
)


def load_extracts_strictly(
    exports: Exports, store: Store, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Release:
    """Merge only fully valid extracts into the dimensions and publish rejection reasons for the rest.

    A rejected extract can be corrected and resubmitted at any time. Loaded extracts are not revalidated.
    """
    draft = steps.begin_load(store)
    results = run_concurrently(
        store.spark, (partial(_load_roster, draft, exports, dim) for dim in dimensions)
    )
    rows = [result for roster_results in results for result in roster_results]
    if EXTRACT_VERDICTS in draft:
        validated_extracts = {(row["roster"], row["extract_date"]) for row in rows}
        previous_results = draft.read(EXTRACT_VERDICTS).collect()
        rows += [
            row.asDict()
            for row in previous_results
            if (row.roster, row.extract_date) not in validated_extracts
        ]
    draft.replace(
        EXTRACT_VERDICTS, literal_table(store.spark, rows, _VALIDATION_RESULT_SCHEMA)
    )
    return steps.publish_checked(draft)


def strict_load_report(
    release: Release, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return total and invalid row counts, load status and cumulative id count per roster and extract."""
    extracts = (
        release.read(EXTRACT_VERDICTS)
        .groupBy("roster", "extract_date")
        .agg(
            F.expr("sum(row_count) AS staged_rows"),
            F.expr("sum(if(broken_rule IS NULL, 0, row_count)) AS bad_rows"),
        )
    )
    id_deltas = union_all(
        _get_id_count_deltas(release, dim) for dim in dimensions
    ).groupBy("roster", "extract_date")
    new_id_counts = id_deltas.agg(F.expr("sum(step) AS new_ids"))
    return extracts.join(new_id_counts, ["roster", "extract_date"], "left").selectExpr(
        *extracts.columns,
        "bad_rows = 0 AS loaded",
        "sum(coalesce(new_ids, 0)) OVER (PARTITION BY roster ORDER BY extract_date) AS current_rows",
    )


def _load_roster(draft: Draft, exports: Exports, dimension: Dimension) -> list[dict]:
    loaded_times = steps.LoadRecord.of(draft, dimension.table).delivery_times
    extracts = (
        Snapshots.dated(exports.read(dimension.extracts)).without(loaded_times).rows
    )
    validated = validate_dimension_rows(
        extracts, dimension, per=["extract_date"], check_widths=True
    )
    # Safe to collect: at most one row per extract date and rule.
    results = (
        validated.groupBy("extract_date", F.col("reason").alias("broken_rule"))
        .agg(F.expr("sum(copies) AS row_count"))
        .collect()
    )
    violations = sorted(result for result in results if result.broken_rule)
    for day, rule, row_count in violations:
        log.warning(
            "refused the %s extract of %s: %d rows break %s",
            dimension.roster.name,
            day,
            row_count,
            rule,
        )
    rejected_dates = sorted({violation.extract_date for violation in violations})
    steps.merge_dimension(
        draft,
        dimension,
        Snapshots.dated(extracts.filter(~F.col("extract_date").isin(rejected_dates))),
    )
    return [{"roster": dimension.roster.name, **result.asDict()} for result in results]


def _get_id_count_deltas(release: Release, dimension: Dimension) -> DataFrame:
    """Emit +1 on each row's creation date and -1 on its expiry date, so each date sums to its number of new ids."""
    expiry_expr = "expiry_date" if dimension.keeps_history else "date(NULL)"
    return release.read(dimension.table.name).selectExpr(
        f"'{dimension.roster.name}' AS roster",
        f"stack(2, date(created_at), 1, {expiry_expr}, -1) AS (extract_date, step)",
    )
