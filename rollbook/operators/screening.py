"""Validation of roster snapshots before they are loaded into a dimension.

Exact duplicates are allowed and deduplicated. A row is rejected with the first reason that applies:

* ``no_id``: its id is null;
* ``conflicting_rows``: a different row in the same snapshot has the same id, so neither can be trusted;
* ``no_name``: a required attribute is null;
* ``too_wide``: a string exceeds its declared width (only when width checks are enabled).

``per`` lists the columns that identify a snapshot when a DataFrame holds several, such as ``extract_date``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.comparison import trimmed_length
from rollbook.functions.dates import timestamp_literal
from rollbook.model import Dimension
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.repeats import find_duplicate_candidates
from rollbook.operators.sizing import materialize_if_large


def validate_dimension_rows(
    df: DataFrame,
    dimension: Dimension,
    per: Sequence[str] = (),
    *,
    check_widths: bool = False,
) -> DataFrame:
    """Return one row per snapshot and id, with its attributes, row count (``copies``) and any rejection ``reason``.

    An id's rows are identical if their minimum equals their maximum. Both are partially aggregated before the
    shuffle, so each task emits one row per id regardless of how many duplicates or conflicts it has.
    """
    attributes = f"struct({', '.join(dimension.attributes)})"
    aggregated = df.groupBy(dimension.key, *per).agg(
        F.expr(f"min({attributes}) AS least"),
        F.expr(f"max({attributes}) AS greatest"),
        F.expr("count(*) AS copies"),
    )
    reason = F.when(F.isnull(dimension.key), "no_id").when(
        F.col("disputed"), "conflicting_rows"
    )
    for name in dimension.roster.required[1:]:
        reason = reason.when(F.isnull(name), "no_name")
    if check_widths:
        for name, width in dimension.roster.widths.items():
            reason = reason.when(trimmed_length(name) > width, "too_wide")
    flattened = aggregated.selectExpr(
        dimension.key, "least.*", *per, "copies", "least <> greatest AS disputed"
    )
    return flattened.withColumn("reason", reason).drop("disputed")


def members(df: DataFrame, dimension: Dimension, per: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows, deduplicated by snapshot and id, with the original row count in ``copies``."""
    return (
        validate_dimension_rows(df, dimension, per)
        .filter("reason IS NULL")
        .drop("reason")
    )


def rejected_rows(
    df: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Return every rejected row, including duplicates, with its rejection ``reason``."""
    key = dimension.key
    missing_required = " OR ".join(
        f"{name} IS NULL" for name in dimension.roster.required
    )
    candidates = materialize_if_large(
        find_duplicate_candidates(df, [key, *per], also=missing_required),
        "suspect-rows",
    )
    invalid = validate_dimension_rows(candidates, dimension, per).filter(
        "reason IS NOT NULL"
    )
    reasons = invalid.selectExpr(key, *(f"{name} AS _{name}" for name in per), "reason")
    same_snapshot = " AND ".join(f"{name} = _{name}" for name in per) or None
    matched = join_lookups(
        candidates, Lookup(reasons, key, condition=same_snapshot)
    ).selectExpr(*df.columns, "reason")
    return matched.unionByName(
        candidates.filter(f"{key} IS NULL").selectExpr("*", "'no_id' AS reason")
    )


@dataclass(frozen=True)
class Snapshots:
    """One or more full roster snapshots, identified by the ``per`` columns, each with a ``loaded_at`` timestamp."""

    rows: DataFrame
    per: tuple[str, ...]
    loaded_at: Column

    @classmethod
    def dated(cls, extracts: DataFrame) -> Snapshots:
        """Create snapshots from dated extracts, using the start of each ``extract_date`` as the load time."""
        return cls(
            extracts, ("extract_date",), F.expr("CAST(extract_date AS timestamp_ntz)")
        )

    @classmethod
    def single(cls, roster: DataFrame, run_time: datetime) -> Snapshots:
        return cls(roster, (), timestamp_literal(run_time))

    @classmethod
    def stamped(cls, df: DataFrame) -> Snapshots:
        """Create snapshots from rows that already have a ``loaded_at`` column."""
        return cls(df, ("loaded_at",), F.col("loaded_at"))

    def without(self, load_times: Iterable[datetime]) -> Snapshots:
        """Exclude the snapshots with these load times. A single undated roster is always treated as new."""
        excluded = [timestamp_literal(load_time) for load_time in load_times]
        return (
            replace(self, rows=self.rows.filter(~self.loaded_at.isin(excluded)))
            if self.per and excluded
            else self
        )

    def earliest(self) -> datetime | None:
        """Return the load time of the earliest non-empty snapshot, or None if there are no rows."""
        df = self.rows if self.per else self.rows.limit(1)
        (min_loaded_at,) = df.select(F.min(self.loaded_at).cast("string")).first()
        return min_loaded_at and datetime.fromisoformat(min_loaded_at)

    def with_times(self) -> DataFrame:
        return self.rows.withColumn("loaded_at", self.loaded_at)

    def accepted(self, dimension: Dimension) -> DataFrame:
        return members(self.rows, dimension, self.per).withColumn(
            "loaded_at", self.loaded_at
        )

    def rejected(self, dimension: Dimension) -> DataFrame:
        return rejected_rows(self.rows, dimension, self.per).withColumn(
            "loaded_at", self.loaded_at
        )
