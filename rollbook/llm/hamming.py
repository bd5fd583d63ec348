"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing (Norouzi et al., CVPR 2012).

Each fingerprint is split into segments and indexed in one hash table per segment. If two fingerprints are within the
maximum distance, at least one segment is within a smaller radius. Each bucket therefore probes the Hamming ball around
its value, and the full distance is verified for every candidate. There are no false negatives.

Skewed buckets are split into cells of bounded size and distributed across tasks. Tasks emit only a spanning forest of
the edges they verify, so a large cluster of near duplicates does not produce a row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import iter_range_pairs, ship_library
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize, materialize_with_metrics

CELL_SIZE = 256

# At or above this fingerprint count, collisions in 21-bit segments cost more than the larger 32-bit Hamming balls.
_WIDE_SEGMENTS_THRESHOLD = 1 << 30


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the XOR masks that flip at most ``radius`` of the segment's bits."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]


def plan_segments(count: int, max_distance: int) -> list[Segment]:
    """Plan up to ``count`` segments such that exceeding every radius takes more than ``max_distance`` bit flips."""
    if count < 2 or max_distance < 0:
        raise ValueError(
            "need at least two segments and a distance that is not negative"
        )
    widths = [(64 + i) // count for i in range(count)]
    radii = [(max_distance + 1 + i) // count - 1 for i in range(count)]
    return [
        Segment(sum(widths[:i]), widths[i], radius)
        for i, radius in enumerate(radii)
        if radius >= 0
    ]


def find_hamming_edges(
    df: DataFrame,
    max_distance: int,
    segments: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    ``segments`` and ``cell_size`` only affect performance.
    """
    ship_library(df.sparkSession)
    fingerprints, metrics = materialize_with_metrics(
        df.select("fingerprint").distinct(), "distinct-prints", total=F.count("*")
    )
    plan = plan_segments(
        segments or (3 if metrics["total"] < _WIDE_SEGMENTS_THRESHOLD else 2),
        max_distance,
    )

    # The bucket key packs the table index into the high 32 bits and the segment value into the low 32 bits.
    bucket_exprs = (
        f"{table_index << 32}L | (shiftright(fingerprint, {segment.shift}) & {2**segment.width - 1})"
        for table_index, segment in enumerate(plan)
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    cell_counts = entries.groupBy("bucket").agg(
        F.expr(f"ceil(count(*) / {cell_size}) AS cells")
    )
    skew_lookup = Lookup(
        materialize(cell_counts.filter("cells > 1"), "crowded-buckets"),
        "bucket",
        "left",
    )
    salted = join_lookups(entries, skew_lookup).selectExpr(
        "*", "pmod(xxhash64(fingerprint), coalesce(cells, 1)) AS cell"
    )
    tables = materialize(
        salted.groupBy("bucket", "cell").agg(
            F.expr("collect_list(fingerprint) AS held")
        ),
        "tables",
    )

    # Each pair of cells needs only one comparison, so a cell probes only itself and later cells.
    balls = F.from_json(
        F.lit(str([segment.ball() for segment in plan])), "array<array<bigint>>"
    )
    masks = tables.withColumn(
        "mask", F.explode(balls[F.expr("int(bucket >>> 32)")])
    ).filter("bucket ^ mask >= bucket")
    probes = masks.selectExpr(
        "bucket ^ mask AS bucket", "if(mask = 0, cell, 0) AS lowest", "held AS asking"
    )
    cell_probes = join_lookups(probes, skew_lookup).selectExpr(
        "bucket", "asking", "explode(sequence(lowest, coalesce(cells, 1) - 1)) AS cell"
    )

    # Most cells contain a single fingerprint; pairs of such cells are compared directly in the join.
    is_candidate = f"size(asking) + size(held) > 2 OR bit_count(asking[0] ^ held[0]) BETWEEN 1 AND {max_distance}"
    candidates = (
        cell_probes.join(tables, ["bucket", "cell"])
        .filter(is_candidate)
        .select("asking", "held")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "one bigint, other bigint"
    )


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Given a (2, n) edge array, link each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes, candidates = (
            batch[side].flatten().to_numpy() for side in ("asking", "held")
        )
        row_idx = batch["asking"].value_parent_indices().to_numpy()
        lengths = batch["held"].value_lengths().to_numpy()
        forest = np.empty((2, 0), np.int64)
        for probe_idx, candidate_idx in iter_range_pairs(
            (np.cumsum(lengths) - lengths)[row_idx], lengths[row_idx]
        ):
            pairs = np.stack([probes[probe_idx], candidates[candidate_idx]])
            is_close = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            forest = spanning_forest(np.hstack([forest, pairs[:, is_close]]))
        yield pa.record_batch({"one": forest[0], "other": forest[1]})
