"""Prefiltering of a table to rows with potentially duplicate keys, ahead of more expensive processing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.sizing import fits_broadcast
from rollbook.sources.scratch import materialize


def find_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], also: str = "false"
) -> DataFrame:
    """Return a superset of the rows that are duplicated on ``columns`` or match the SQL condition ``also``.

    Only a hash of the values is shuffled, so the caller must still compare the actual values. When duplicates are
    rare, as is typical, the rows are filtered without a shuffle. Very small tables skip the extra pass.
    """
    if fits_broadcast(df, times=10):
        return df
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    groups = hashed.groupBy("_hash").agg(
        F.expr(f"count(*) > 1 OR bool_or({also}) AS wanted")
    )
    candidate_hashes = materialize(
        groups.filter("wanted").select("_hash"), "repeated-hashes"
    )
    return join_lookups(hashed, Lookup(candidate_hashes, "_hash", "left_semi")).drop(
        "_hash"
    )
