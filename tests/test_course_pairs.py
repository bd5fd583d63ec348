import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rollbook.plans.analytics import pairing
from rollbook.plans.analytics.pairing import course_pairs
from rollbook.sources.scratch import materialize
from tests.support import collect_multiset, get_executed_plan, make_df

ENROLLMENT_SCHEMA = "student_id string, course_id string, semester string"


def compute_pairs_brute_force(rows, min_shared):
    baskets = defaultdict(set)
    students_by_pair = defaultdict(set)
    students_by_course = defaultdict(set)
    for student, course, semester in (row for row in rows if None not in row):
        baskets[student, semester].add(course)
        students_by_course[course].add(student)
    for (student, _), courses in baskets.items():
        for pair in combinations(sorted(courses), 2):
            students_by_pair[pair].add(student)
    pair_counts = (
        (a, b, len(students), len(students_by_course[a]), len(students_by_course[b]))
        for (a, b), students in students_by_pair.items()
    )
    return Counter(
        (*row, row[2] / min(row[3:])) for row in pair_counts if row[2] >= min_shared
    )


@pytest.mark.parametrize(("min_shared", "block_size"), [(5, 4), (3, 25), (1, 6)])
def test_blocking_and_large_basket_handling_match_brute_force(
    spark, min_shared, block_size
):
    rng = random.Random(min_shared)
    rows = [
        (
            f"S{student}",
            rng.choice([None, *(f"C{i}" for i in range(25))]),
            rng.choice(["1", "2", None]),
        )
        for student in range(40)
        for _ in range(120 if student < 7 else 12)
    ]
    expected = compute_pairs_brute_force(rows, min_shared)
    assert len(expected) > 100
    assert (
        collect_multiset(
            course_pairs(
                make_df(spark, ENROLLMENT_SCHEMA, rows), min_shared, block_size
            )
        )
        == expected
    )


def test_counts_student_in_every_course_without_pair_explosion(spark):
    num_courses = 60_000
    regular_df = spark.range(4 * num_courses).selectExpr(
        "'S' || (id div 2)", f"'C' || (id % {num_courses})", "'1'"
    )
    skewed_df = spark.range(num_courses).selectExpr("'everywhere'", "'C' || id", "'1'")
    pairs_df = course_pairs(
        regular_df.union(skewed_df).toDF("student_id", "course_id", "semester")
    )
    assert collect_multiset(pairs_df, "shared_students", "overlap_share") == {
        (5, 1.0): num_courses // 2
    }


def test_disjoint_large_baskets_produce_no_candidate_pairs(spark, monkeypatch):
    materialized_dfs, num_courses = {}, 20_000

    def materialize_spy(df, label):
        materialized_dfs[label] = materialize(df, label)
        return materialized_dfs[label]

    monkeypatch.setattr(pairing, "materialize", materialize_spy)
    single_course_df = spark.range(4 * num_courses).selectExpr(
        "'S' || id", f"'C' || (id % {num_courses})", "'1'"
    )
    large_baskets_df = spark.range(num_courses).selectExpr(
        "'long' || (id % 10)", "'C' || id", "'1'"
    )
    assert course_pairs(
        single_course_df.union(large_baskets_df).toDF(
            "student_id", "course_id", "semester"
        )
    ).isEmpty()
    assert materialized_dfs["candidate-pairs"].isEmpty()


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    captured_dfs = {}
    num_partitions = spark.sparkContext.defaultParallelism + 3

    def materialize_spy(df, label):
        captured_dfs[label] = df
        return materialize(df, label)

    monkeypatch.setattr(pairing, "materialize", materialize_spy)
    monkeypatch.setattr(pairing, "_PAIRS_PER_TASK", 2 * 45)
    enrollments_df = spark.range(2 * num_partitions * 10).selectExpr(
        "'S' || (id div 10)", "'C' || (id % 10)", "'1'"
    )
    pairs_df = course_pairs(enrollments_df.toDF("student_id", "course_id", "semester"))
    assert collect_multiset(pairs_df, "shared_students") == {(2 * num_partitions,): 45}
    assert f"RoundRobinPartitioning({num_partitions})" in get_executed_plan(
        captured_dfs["course-pairs"]
    )
