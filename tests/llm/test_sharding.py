from collections import Counter

import pytest

from rollbook.llm.queries import SHARDS, document_shards
from rollbook.llm.sharding import (
    ShardTable,
    assign_shards,
    preference_order,
    write_shards,
)
from tests.llm.corpus import Document, documents, make_edge_case_documents, spark_hash
from tests.support import collect_multiset, get_executed_plan

SHARD_TABLE = ShardTable.fill("abcde", 101)


def get_slot_owners(table: ShardTable) -> list[str]:
    return [table.shards[owner] for owner in table.owners]


def test_assigns_slots_round_robin_in_preference_order():
    preferences = {shard: list(preference_order(shard, 101)) for shard in "abcde"}
    assert all(sorted(order) == list(range(101)) for order in preferences.values())
    expected = [None] * 101
    for turn in range(101):
        shard = "abcde"[turn % 5]
        expected[
            next(slot for slot in preferences[shard] if expected[slot] is None)
        ] = shard
    assert get_slot_owners(SHARD_TABLE) == expected
    assert ShardTable.fill("edcbaa", 101) == SHARD_TABLE


def test_shards_are_balanced_and_removal_reassigns_few_slots():
    before, after = (
        get_slot_owners(ShardTable.fill(shards))
        for shards in (SHARDS[:50], SHARDS[1:50])
    )
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    extra_reassignments = sum(
        old != new and old != SHARDS[0] for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [("", 7), ("ab", 9), ("a", 1), ("abcd", 3), ("ab", 2**31 - 1)]
)
def test_rejects_invalid_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_assigns_each_row_to_its_slot_owner(spark):
    rows = [
        *make_edge_case_documents(),
        *(Document(doc_id, "text") for doc_id in range(200)),
    ]
    id_hashes = [
        (
            42
            if row.doc_id is None
            else spark_hash(row.doc_id.to_bytes(8, "little", signed=True))
        )
        for row in rows
    ]
    sharded_df = assign_shards(documents(spark, rows, "slot", "Shard"), SHARD_TABLE)
    expected = Counter(
        (*row[:2], "extra", id_hash % 101, get_slot_owners(SHARD_TABLE)[id_hash % 101])
        for row, id_hash in zip(rows, id_hashes)
    )
    assert (
        collect_multiset(sharded_df, "doc_id", "text", "original", "slot", "shard")
        == expected
    )


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_documents())
    write_shards(docs_df, SHARD_TABLE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text", "shard") == collect_multiset(
        assign_shards(docs_df, SHARD_TABLE), "doc_id", "text", "shard"
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), SHARD_TABLE).isEmpty()


def test_query_assigns_shards_without_shuffle(shuffling, sample):
    plan = get_executed_plan(document_shards(shuffling, str(sample)))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "ExistingRDD" not in plan
    )
