"""Approximate heavy-hitter detection in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merge sketches in two stages so that no single task receives a sketch from every input partition.
_MERGE_GROUPS = 256

# Sketch counters per potential heavy hitter. Keeps the estimation error below a quarter of the minimum share.
_COUNTERS_PER_VALUE = 12


def frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_share: float
) -> DataFrame:
    """Return values estimated to cover at least ``min_share`` of their group's rows, with ``estimate`` and ``share``.

    Each group yields at most ``1 / min_share`` rows, regardless of cardinality. Null counts as a regular value.
    """
    top_k = math.ceil(1 / min_share)
    num_counters = top_k * _COUNTERS_PER_VALUE
    partial_sketches = df.groupBy(
        group_col, F.expr(f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(
        F.expr(f"approx_top_k_accumulate({value_col}, {num_counters}) AS sketch"),
        F.expr("count(*) AS total"),
    )
    merged_sketches = partial_sketches.groupBy(group_col).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    return (
        merged_sketches.selectExpr(
            group_col,
            "total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({value_col}, estimate)",
        )
        .selectExpr(group_col, value_col, "estimate", "estimate / total AS share")
        .filter(F.col("share") >= min_share)
    )
