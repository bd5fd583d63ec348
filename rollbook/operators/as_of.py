"""Point-in-time (as-of) lookups of dimension attributes.

An interval is a row that is valid from ``effective_date`` (inclusive) to ``expiry_date`` (exclusive). History starts
when a key is first loaded, which is often after its first enrollments, so its first interval (``is_first``) also
covers all earlier dates. Every date therefore falls into exactly one interval of a known key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.model import Dimension
from rollbook.operators.lookup import Lookup
from rollbook.operators.screening import members


def version_intervals(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the versions of an SCD Type 2 dimension as intervals, flagging each key's first with ``is_first``."""
    window = f"OVER (PARTITION BY {dimension.key} ORDER BY {dimension.surrogate_key})"
    return versions.selectExpr("*", f"row_number() {window} = 1 AS is_first")


def value_intervals(
    extracts: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Collapse the accepted rows of dated extracts into intervals with identical values in ``columns``."""
    window = f"OVER (PARTITION BY {dimension.key} ORDER BY extract_date)"
    values = f"struct({', '.join(columns)})"
    accepted = members(extracts, dimension, per=["extract_date"])
    with_change_flag = accepted.selectExpr(
        "*", f"{values} IS DISTINCT FROM lag({values}) {window} AS changed"
    )
    return with_change_flag.filter("changed").selectExpr(
        dimension.key,
        *columns,
        "extract_date AS effective_date",
        f"lead(extract_date) {window} AS expiry_date",
        f"lag(extract_date) {window} IS NULL AS is_first",
    )


def as_of_lookup(
    intervals: DataFrame, key: str, date_column: str, *columns: str
) -> Lookup:
    """Build a lookup that adds the SQL expressions ``columns`` from the interval containing a row's ``date_column``.

    This is an equi-join on ``key``; the date range only filters that key's intervals.
    """
    valid_from = f"_{key}_since"
    valid_to = f"_{key}_until"
    table = intervals.selectExpr(
        key,
        *columns,
        f"if(is_first, NULL, effective_date) AS {valid_from}",
        f"expiry_date AS {valid_to}",
    )
    in_interval = f"({valid_from} IS NULL OR {valid_from} <= {date_column}) AND ({valid_to} IS NULL OR {date_column} < {valid_to})"
    return Lookup(table, key, condition=in_interval)
