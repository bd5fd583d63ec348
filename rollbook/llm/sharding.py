"""Balanced shard assignment by consistent hashing with a lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own permutation of the table's slots. The table is filled round-robin, with each shard taking the
first free slot in its permutation. Slot counts therefore differ by at most one, and adding or removing a shard
reassigns few slots among the others. A row is assigned to the shard that owns the slot its key hashes to.

The table depends only on the shard names, not on the data. It is broadcast, so assigning rows needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.rows import pack_rows, unpack_rows

# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1 << 20


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table. ``owners`` maps each slot to the index of its shard in ``shards``."""

    shards: tuple[str, ...]
    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Iterable[str], num_slots: int = 65_537) -> ShardTable:
        """Build the table from shard names in any order. Keep ``num_slots`` fixed when adding or removing shards."""
        names = tuple(sorted(set(shards)))
        if not 0 < len(names) <= num_slots <= MAX_SLOTS:
            raise ValueError(
                f"need at least one shard, a slot for each, and at most {MAX_SLOTS} slots"
            )
        if num_slots < 2 or any(
            num_slots % divisor == 0 for divisor in range(2, isqrt(num_slots) + 1)
        ):
            raise ValueError(f"the number of slots must be prime, not {num_slots}")
        preferences = [preference_order(name, num_slots) for name in names]
        owners: dict[int, int] = {}
        for shard_idx, preferred_slots in islice(
            cycle(enumerate(preferences)), num_slots
        ):
            owners[next(slot for slot in preferred_slots if slot not in owners)] = (
                shard_idx
            )
        return cls(names, tuple(owners[slot] for slot in range(num_slots)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that maps each ``slot`` to its ``shard``."""
        owners = F.split(F.lit(",".join(map(str, self.owners))), ",")
        slots = spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "owner")
        )
        return slots.select(
            "slot", F.lit(list(self.shards))[F.col("owner").cast("int")].alias("shard")
        )


def preference_order(shard: str, num_slots: int) -> Iterator[int]:
    """Return the shard's permutation of the slots. With a prime table size, any stride visits each slot once."""
    digest = sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Only the key is read, so texts may be null, empty or long. Rows with equal keys, including null keys, go to the
    same shard. Duplicate rows are preserved, and empty input produces empty output.
    """
    slot = F.pmod(F.xxhash64(F.col("original")[key]), F.lit(len(table.owners))).cast(
        "int"
    )
    shard_lookup = F.broadcast(table.to_frame(df.sparkSession))
    return unpack_rows(
        pack_rows(df).withColumn("slot", slot).join(shard_lookup, "slot", "left"),
        "slot",
        "shard",
    )


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are written by multiple tasks."""
    assign_shards(df, table, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
