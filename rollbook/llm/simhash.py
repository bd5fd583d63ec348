"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Texts that share most of their shingles have fingerprints with a small Hamming distance. Documents are clustered by
the connected components of similar fingerprints. Fingerprints are deduplicated before the search, so any number of
exact copies of a text adds only one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.hamming import find_hamming_edges
from rollbook.llm.rows import join_on_row_key, pack_with_row_key, unpack_rows
from rollbook.llm.text import lower_ascii, split_words
from rollbook.operators.graph import connected_components
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, a 64-bit ``fingerprint``, ``component_id`` and ``is_first``.

    ``component_id`` is the smallest ``doc_id`` in the component. Exactly one row per component has ``is_first`` set,
    even with duplicate rows or null ids. A text shorter than ``shingle_words`` counts as one shingle. Null and empty
    texts have fingerprint 0 and are clustered like any other. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    return _cluster_near_duplicates(
        pack_with_row_key(documents), shingle_words, max_distance
    ).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each group from ``find_near_duplicate_groups``, preserving all columns."""
    packed = pack_with_row_key(documents)
    duplicate_keys = (
        _cluster_near_duplicates(packed, shingle_words, max_distance)
        .filter("NOT is_first")
        .select("row_key")
    )
    return unpack_rows(
        join_on_row_key(packed, materialize(duplicate_keys, "near-copies"), "left_anti")
    )


def _cluster_near_duplicates(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(_compute_fingerprints(df, shingle_words), "fingerprints")
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    clustered = join_lookups(
        fingerprints, Lookup(components, "fingerprint", "left")
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    members = materialize(clustered, "group-members")
    groups = members.groupBy("root").agg(
        F.expr("min(row_key) AS first_key"),
        F.expr("min(doc_id) AS first_id"),
        F.expr("count(*) AS members"),
    )
    duplicate_groups = materialize(
        groups.filter("members > 1").drop("members"), "groups"
    )
    return join_lookups(members, Lookup(duplicate_groups, "root", "left")).selectExpr(
        *("row_key", "doc_id", "fingerprint"),
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(first_key = row_key, true) AS is_first",
    )


def _compute_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    tokenized = df.select(
        "row_key",
        "original.doc_id",
        split_words(lower_ascii("original.text")).alias("words"),
    )
    shingle_starts = tokenized.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS start",
    )
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("start") + offset) for offset in range(shingle_words)),
    )
    hashed = shingle_starts.withColumn(
        "hashed", F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)
    )

    # Each sum packs two 32-bit counters. A text's shingles are all in one partition, so they aggregate map-side.
    bit_count_exprs = (
        F.expr(f"sum((hashed >>> {bit}) & {2**32 + 1}) AS votes_{bit}")
        for bit in range(32)
    )
    bit_counts = hashed.groupBy("row_key", "doc_id").agg(
        F.expr("count(*) div 2 AS half"), *bit_count_exprs
    )
    low_counts = [f"votes_{bit} & {2**32 - 1}" for bit in range(32)]
    high_counts = [f"shiftright(votes_{bit}, 32)" for bit in range(32)]
    append_bit = "(bits, ones) -> shiftleft(bits, 1) | bigint(ones > half)"
    fingerprint_expr = f"aggregate(array({', '.join(reversed(low_counts + high_counts))}), 0L, {append_bit})"
    return bit_counts.selectExpr(
        "row_key", "doc_id", f"{fingerprint_expr} AS fingerprint"
    )
