"""Exact co-enrollment counts for pairs of courses that enough students take in the same semester.

Generating all pairs per student is quadratic in the length of the longest course list. Three optimizations avoid this:

* Courses with fewer students than the threshold cannot be in any pair, so they are pruned before pairing.
* Of n students who share a pair, the one with the shortest list is not among the n - 1 longest lists of either
  course. Each course is therefore excluded from its n - 1 longest lists during candidate generation. These deferred
  rows are only checked against the candidate pairs generated from the rest.
* The remaining long lists are split into blocks, and each pair of blocks is processed as a separate small group.

Spark sizes tasks by input bytes, which is a poor predictor of how many pairs they generate. The number of pairs is
therefore computed first and used to repartition the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.numbering import number_rows
from rollbook.operators.rows import sum_by
from rollbook.operators.sizing import estimate_num_tasks
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, materialize_with_metrics

_TARGET_ROWS_PER_TASK = 500_000
_PAIRS_PER_TASK = 2_000_000


def course_pairs(
    enrollments: DataFrame, min_shared: int = 5, block_size: int = 512
) -> DataFrame:
    """Return pairs sharing at least ``min_shared`` students, with both course sizes and the overlap coefficient."""
    distinct_enrollments = (
        enrollments.select("student_id", "course_id", "semester").dropna().distinct()
    )
    student_courses, input_metrics = materialize_with_metrics(
        distinct_enrollments, "courses-taken", total=F.count("*")
    )
    num_tasks = estimate_num_tasks(
        student_courses.sparkSession, input_metrics["total"], _TARGET_ROWS_PER_TASK
    )
    course_sizes = student_courses.groupBy("course_id").agg(
        F.expr("count(DISTINCT student_id) AS students")
    )
    block_counts = student_courses.groupBy("student_id").agg(
        F.expr(f"int(ceil(count(*) / {block_size})) AS blocks")
    )
    courses, (long_lists, long_list_metrics) = run_concurrently(
        student_courses.sparkSession,
        [
            lambda: number_rows(
                course_sizes.filter(F.col("students") >= min_shared), "code"
            ),
            lambda: materialize_with_metrics(
                block_counts.filter("blocks > 1"),
                "long-course-lists",
                total=F.count("*"),
            ),
        ],
    )
    encoded = join_lookups(
        student_courses, Lookup(courses.select("course_id", "code"), "course_id")
    )

    with_blocks = join_lookups(
        encoded, Lookup(long_lists, "student_id", "left"), profile=student_courses
    )
    if long_list_metrics["total"]:
        long_list_rows = materialize(
            with_blocks.filter("blocks > 1"), "long-course-lists"
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY code ORDER BY blocks DESC, student_id)"
        )
        ranked = (
            long_list_rows.select("code", "student_id", "blocks")
            .distinct()
            .withColumn("rank", F.expr(rank_expr))
        )
        longest = materialize(
            ranked.filter(F.col("rank") < min_shared).select("code", "student_id"),
            "longest-lists",
        )
        rows_to_pair = with_blocks.filter("blocks IS NULL").unionByName(
            long_list_rows.join(longest, longest.columns, "left_anti")
        )
        deferred_rows = long_list_rows.join(longest, longest.columns, "left_semi")
        pair_counts = _add_deferred_student_counts(
            materialize(_count_pairs(rows_to_pair, num_tasks), "candidate-pairs"),
            deferred_rows,
            long_list_rows,
        )
    else:
        pair_counts = _count_pairs(with_blocks, num_tasks)
    return _with_pair_metrics(
        materialize(
            pair_counts.filter(F.col("shared_students") >= min_shared), "course-pairs"
        ),
        courses,
    )


def _count_pairs(encoded: DataFrame, num_tasks: int) -> DataFrame:
    """Count students per pair of course codes ``one`` < ``other``, collecting course lists in ``num_tasks`` tasks."""

    def block_expr(code_col: str) -> str:
        return f"pmod(hash({code_col}), blocks)"

    replicated = encoded.fillna({"blocks": 1}).selectExpr(
        "*",
        f"{block_expr('code')} AS own",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    block_pair_keys = ["student_id", "blocks", "low", "high"]
    baskets = (
        replicated.selectExpr(
            "*", "least(own, partner) AS low", "greatest(own, partner) AS high"
        )
        .repartition(num_tasks, *block_pair_keys)
        .groupBy(*block_pair_keys, "semester")
        .agg(F.expr("collect_list(code) AS codes"))
        .filter("size(codes) > 1")
        .groupBy(*block_pair_keys)
        .agg(
            F.expr("collect_list(codes) AS semesters"),
            F.expr("sum(size(codes) * (size(codes) - 1L) div 2) AS pairs"),
        )
    )
    stored_baskets, metrics = materialize_with_metrics(
        baskets.drop("student_id"), "course-lists", pairs=F.sum("pairs")
    )
    # A course pair hashes to the same block pair in every semester, so each student is deduplicated within one row.
    partners_expr = "array_distinct(flatten(filter(semesters, codes -> array_contains(codes, one))))"
    pairs = (
        stored_baskets.repartition(
            estimate_num_tasks(
                encoded.sparkSession, metrics["pairs"] or 0, _PAIRS_PER_TASK
            )
        )
        .selectExpr("*", "explode(array_distinct(flatten(semesters))) AS one")
        .selectExpr(
            "blocks", "low", "high", "one", f"explode({partners_expr}) AS other"
        )
        .filter(
            f"one < other AND (low = high OR {block_expr('one')} <> {block_expr('other')})"
        )
    )
    return pairs.groupBy("one", "other").agg(F.expr("count(*) AS shared_students"))


def _add_deferred_student_counts(
    candidates: DataFrame, deferred_rows: DataFrame, encoded: DataFrame
) -> DataFrame:
    """Add to each candidate pair's count the students with one course in ``deferred_rows`` and the other in ``encoded``."""
    directed_pairs = candidates.selectExpr(
        "one", "other", "stack(2, one, other, other, one) AS (code, partner)"
    )
    deferred_matches = join_lookups(
        directed_pairs,
        Lookup(deferred_rows.select("code", "student_id", "semester"), "code"),
    )
    partners = encoded.selectExpr("code AS partner", "student_id", "semester")
    co_enrollments = deferred_matches.join(
        partners, partners.columns, "left_semi"
    ).select("one", "other", "student_id")
    increments = co_enrollments.distinct().selectExpr(
        "one", "other", "1 AS shared_students"
    )
    return sum_by(["one", "other"], ["shared_students"], candidates, increments)


def _with_pair_metrics(pairs: DataFrame, courses: DataFrame) -> DataFrame:
    course_lookups = (
        Lookup(
            courses.selectExpr(
                f"code AS {side}", f"struct(course_id, students) AS {side}_course"
            ),
            side,
        )
        for side in ("one", "other")
    )
    ordered_pairs = join_lookups(pairs, *course_lookups).selectExpr(
        "least(one_course, other_course) AS a",
        "greatest(one_course, other_course) AS b",
        "shared_students",
    )
    return ordered_pairs.selectExpr(
        "a.course_id AS course_a",
        "b.course_id AS course_b",
        "shared_students",
        "a.students AS students_a",
        "b.students AS students_b",
        "shared_students / least(a.students, b.students) AS overlap_share",
    )
