"""Skew-resistant joins to lookup tables of any size that have few rows per key.

The join strategy depends on the size of each side relative to the session's broadcast threshold:

* Broadcast: used for small lookup tables. A moderately larger table is also broadcast if its known row count fits
  in memory and this avoids shuffling a much larger input.
* Filtered shuffle: if only the input is small, as in a micro-batch, its keys are broadcast to prefilter the table.
* Salted shuffle: otherwise both sides are shuffled, and hot keys are salted across several tasks. A lookup table
  much smaller than the input uses a shuffle hash join, which avoids sorting and spilling the input.

Adaptive query execution (AQE) cannot handle the skew in the last case alone: it cannot split a join whose other
side comes directly from an aggregation on the join key, as most lookup tables here do.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.frequent import frequent_values
from rollbook.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    fits_hash_join,
    estimate_hash_table_bytes,
    row_bytes,
    num_shuffle_partitions,
    min_heap_bytes,
)

# Keys below this share of the rows are left to AQE. This caps the number of hot keys at 1,000.
_MIN_HOT_KEY_SHARE = 0.001

# Salt buckets are this many times smaller than an average partition, so that they distribute evenly.
_SALT_BUCKETS_PER_PARTITION = 8

# A lookup table is worth holding in memory if the input is at least this many times larger.
_SIZE_RATIO_THRESHOLD = 8

# The broadcast threshold is low because compressed size is a poor proxy for memory use. Tables with known row counts
# may exceed it by this factor, provided those in one set of lookups together fit in this fraction of the heap.
_COUNTED_SIZE_MULTIPLIER = 4
_HEAP_FRACTION = 0.2


@dataclass(frozen=True)
class Lookup:
    """A join to ``table`` on the shared column ``key`` and an optional SQL ``condition``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. For a table of ids and numbers, set
    ``most_rows`` to an upper bound on its row count, if known.
    """

    table: DataFrame
    key: str
    how: str = "inner"
    condition: str | None = None
    most_rows: int | None = None


@dataclass(frozen=True)
class Broadcast:
    """Broadcast the lookup table to avoid shuffling the input."""

    def join(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        return _join(df, F.broadcast(lookup.table), [lookup.key], lookup)


@dataclass(frozen=True)
class FilteredShuffle:
    """Prefilter the lookup table with a broadcast semi join on ``keys``, so that only matching rows are shuffled."""

    keys: DataFrame

    def join(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        filtered_table = lookup.table.join(
            F.broadcast(self.keys), lookup.key, "left_semi"
        )
        return _join(df, filtered_table, [lookup.key], lookup)


@dataclass(frozen=True)
class SaltedShuffle:
    """Shuffle both sides with salted hot keys. ``pieces`` maps each hot key's hash to its number of salt buckets."""

    pieces: Mapping[int, int]
    hashes_table: bool = False

    def join(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        # Equal values of different types hash differently, so both sides cast the key to the input's type first.
        key_type = df.schema[lookup.key].dataType.simpleString()
        num_buckets = self._pieces_of(f"try_cast({lookup.key} AS {key_type})")
        # Salt by input partition id. Unlike a random number it is stable across task retries,
        # and unlike a row hash it also spreads out duplicate rows.
        salted = df.withColumn("_salt", F.spark_partition_id() % num_buckets)
        replicated = lookup.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        table = replicated.hint("shuffle_hash") if self.hashes_table else replicated
        return _join(salted, table, [lookup.key, "_salt"], lookup).drop("_salt")

    def _pieces_of(self, key: str) -> Column:
        if not self.pieces:
            return F.lit(1)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces.items()
        )
        return F.expr(
            f"if(xxhash64({key}) IN ({hashes}), map({entries})[xxhash64({key})], 1)"
        )


JoinStrategy = Broadcast | FilteredShuffle | SaltedShuffle


def join_lookups(
    df: DataFrame, *lookups: Lookup, profile: DataFrame | None = None
) -> DataFrame:
    """Join ``df`` to each lookup table. The lookups must have distinct join keys.

    Shuffle joins run before joins that widen the rows, unless one lookup may depend on another.

    If both sides are large, the key columns are scanned once, eagerly, to detect hot keys. If ``df`` is expensive
    to compute, pass as ``profile`` a cheaper DataFrame that contains all of its keys, such as its source.
    """
    tables = {lookup.key: lookup.table for lookup in lookups}
    row_counts = {
        lookup.key: lookup.most_rows
        for lookup in lookups
        if lookup.most_rows is not None
    }
    strategies = choose_join_strategies(
        df if profile is None else profile, tables, row_counts
    )
    joined = df
    join_order = _join_order(df, lookups, strategies)
    for lookup in (lookups[index] for index in join_order):
        joined = strategies[lookup.key].join(joined, lookup)
    return (
        joined
        if join_order == sorted(join_order)
        else joined.select(join_lookups_with_aqe(df, *lookups).columns)
    )


def join_lookups_with_aqe(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join ``df`` to each lookup table lazily, leaving the strategy to AQE and preserving predicate pushdown.

    Use this when keys cannot be skewed, or between materialized tables, where Spark can handle skew itself.
    """
    for lookup in lookups:
        df = _join(df, lookup.table, [lookup.key], lookup)
    return df


def choose_join_strategies(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    row_counts: Mapping[str, int] | None = None,
) -> dict[str, JoinStrategy]:
    """Choose a strategy for each join key of ``df``, valid for any lookup table no larger than the given one.

    ``row_counts`` holds the tables' row counts, where known. Iterative jobs can choose once and reuse the result in
    every iteration.
    """
    strategies: dict[str, JoinStrategy] = {
        key: Broadcast() for key, table in tables.items() if fits_broadcast(table)
    }
    remaining_keys = [key for key in tables if key not in strategies]
    if not remaining_keys:
        return strategies
    if fits_broadcast(df):
        return strategies | {
            key: FilteredShuffle(df.select(key).distinct()) for key in remaining_keys
        }
    small_side_keys = [
        key
        for key in remaining_keys
        if estimated_bytes(tables[key]) * _SIZE_RATIO_THRESHOLD <= estimated_bytes(df)
    ]
    broadcast_keys = _select_broadcast_keys(
        df.sparkSession, {key: tables[key] for key in small_side_keys}, row_counts or {}
    )
    strategies |= dict.fromkeys(broadcast_keys, Broadcast())
    if shuffle_keys := [key for key in remaining_keys if key not in broadcast_keys]:
        strategies |= _plan_salted_shuffles(
            df,
            shuffle_keys,
            [key for key in small_side_keys if fits_hash_join(tables[key])],
        )
    return strategies


def _select_broadcast_keys(
    spark: SparkSession, tables: Mapping[str, DataFrame], row_counts: Mapping[str, int]
) -> list[str]:
    """Return the join keys of as many tables with known row counts as fit in the broadcast memory budget."""
    size_limit = broadcast_limit(spark) * _COUNTED_SIZE_MULTIPLIER
    memory_budget = min_heap_bytes(spark) * _HEAP_FRACTION
    eligible_keys = [
        key
        for key, table in tables.items()
        if key in row_counts and estimated_bytes(table) <= size_limit
    ]
    bytes_by_key = {
        key: estimate_hash_table_bytes(tables[key], row_counts[key])
        for key in eligible_keys
    }
    keys = sorted(bytes_by_key, key=bytes_by_key.get)
    return [
        key
        for key, total in zip(keys, accumulate(map(bytes_by_key.get, keys)))
        if total <= memory_budget
    ]


def _join_order(
    df: DataFrame, lookups: Sequence[Lookup], strategies: Mapping[str, JoinStrategy]
) -> list[int]:
    """Return the lookup indices in the order that keeps rows narrow during shuffles."""
    indices = list(range(len(lookups)))
    is_broadcast = [isinstance(strategies[lookup.key], Broadcast) for lookup in lookups]
    if all(is_broadcast) or any(
        lookup.condition or lookup.key not in df.columns for lookup in lookups
    ):
        return indices

    def get_sort_key(index: int) -> float:
        lookup = lookups[index]
        added_bytes = (
            row_bytes(lookup.table.drop(lookup.key))
            if lookup.how in ("inner", "left")
            else 0
        )
        if not is_broadcast[index]:
            return added_bytes
        # Run a join first if it filters rows and adds fewer bytes than its join key, which may then be pruned.
        reduces_size = lookup.how != "left" and added_bytes < row_bytes(
            lookup.table.select(lookup.key)
        )
        return -math.inf if reduces_size else math.inf

    return sorted(indices, key=get_sort_key)


def _plan_salted_shuffles(
    df: DataFrame, keys: list[str], hash_join_keys: list[str]
) -> dict[str, SaltedShuffle]:
    num_partitions = num_shuffle_partitions(df.sparkSession)
    hashes = df.selectExpr(
        f"posexplode(array({', '.join(f'xxhash64({key})' for key in keys)})) AS (slot, hashed)"
    )
    hot_keys = frequent_values(
        hashes, "slot", "hashed", max(_MIN_HOT_KEY_SHARE, 0.25 / num_partitions)
    ).collect()
    bucket_counts: list[dict[int, int]] = [{} for _ in keys]
    for row in hot_keys:
        bucket_counts[row.slot][row.hashed] = math.ceil(
            row.share * num_partitions * _SALT_BUCKETS_PER_PARTITION
        )
    return {
        key: SaltedShuffle(counts, key in hash_join_keys)
        for key, counts in zip(keys, bucket_counts)
    }


def _join(
    df: DataFrame, table: DataFrame, keys: list[str], lookup: Lookup
) -> DataFrame:
    if lookup.condition is None:
        return df.join(table, keys, lookup.how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        [
            *(f"{key} = {alias}" for key, alias in key_aliases.items()),
            f"({lookup.condition})",
        ]
    )
    return df.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), lookup.how
    ).drop(*key_aliases.values())
