import pytest

from rollbook.model import STUDENT, STUDENTS
from rollbook.operators.numbering import number_rows
from rollbook.plans.loading.key_registry import assign_surrogate_keys, registry_table
from tests.campus import student
from tests.support import collect_multiset, get_executed_plan, make_df


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_ordered_row_numbers_are_independent_of_partitioning(shuffling, partitions):
    df = shuffling.range(2_000).selectExpr("'S' || id AS name").repartition(partitions)
    numbered_df = number_rows(df, "number", after=2**40, order_by=["name"])
    expected = enumerate(sorted(f"S{i}" for i in range(2_000)), start=2**40 + 1)
    assert sorted(collect_multiset(numbered_df, "number", "name").elements()) == list(
        expected
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_numbers_only_matching_rows_and_gives_duplicates_distinct_numbers(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id > 300 AND id % 3 = 0 AS chosen"
    )
    numbered_df = number_rows(df, "number", where="chosen")
    assert collect_multiset(numbered_df) == {
        (False, None): 767,
        **{(True, number): 1 for number in range(1, 234)},
    }


def test_registry_continues_sequence_and_preserves_existing_keys(spark, store):
    for student_ids in (["S2", "S10", "S2", None], ["S1", "S2"], ["S1"]):
        release = assign_surrogate_keys(
            make_df(spark, STUDENTS, map(student, student_ids)), store, STUDENT
        )
    keys = collect_multiset(
        release.read(registry_table(STUDENT).name), "student_id", "student_key"
    )
    assert keys == {("S10", 1): 1, ("S2", 2): 1, ("S1", 3): 1}
