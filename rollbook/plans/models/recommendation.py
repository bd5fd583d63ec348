"""Course recommendations based on peer group enrollments.

Students in the same programme take overlapping courses. Label propagation on the bipartite student-course graph
finds these peer groups, and each student is recommended the most popular courses in their group. There are no
pairwise course or student comparisons, so the cost is linear in the number of enrollments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.numbering import number_rows
from rollbook.sources.scratch import materialize

# Long rank ranges are exploded in chunks of this size to distribute the work across tasks.
_RANKS_PER_CHUNK = 1024


def recommend_courses(
    enrollments: DataFrame, top_k: int = 5, num_iterations: int = 3
) -> DataFrame:
    """Return the ``top_k`` courses each student has not taken, with ``course_rank`` and ``score``.

    The score is the number of peers who took the course. If a peer group has too few candidates, fall back to the
    most popular courses overall, with scores below 1.
    """
    student_courses = materialize(
        enrollments.select("student_id", "course_id").dropna().distinct(),
        "courses-taken",
    )
    popularity = materialize(
        student_courses.groupBy("course_id").agg(F.expr("count(*) AS students")),
        "course-sizes",
    )
    students, peer_counts = peer_groups(student_courses, popularity, num_iterations)

    global_scores = popularity.selectExpr(
        "course_id", "students / (students + 1) AS score"
    )
    group_scores = peer_counts.selectExpr(
        "peer_group", "course_id", "double(peers) AS score"
    )
    scores = group_scores.unionByName(global_scores, allowMissingColumns=True)
    ranked = number_rows(
        scores,
        "place",
        order_by=[F.asc_nulls_first("peer_group"), F.desc("score"), "course_id"],
    )

    rank_lookup = ranked.selectExpr(
        "place", "course_id", "score", "peer_group IS NULL AS in_overall"
    )
    candidate_ranks = _get_candidate_ranks(students, ranked, top_k)
    candidates = join_lookups(
        candidate_ranks, Lookup(rank_lookup, "place", condition="in_overall = overall")
    )
    unseen_candidates = candidates.join(
        student_courses, ["student_id", "course_id"], "left_anti"
    )
    max_scores = unseen_candidates.groupBy("student_id", "course_id").agg(
        F.expr("max(score) AS score")
    )
    course_rank_expr = "row_number() OVER (PARTITION BY student_id ORDER BY score DESC, course_id) AS course_rank"
    return max_scores.selectExpr(
        "student_id", course_rank_expr, "course_id", "score"
    ).filter(F.col("course_rank") <= top_k)


def peer_groups(
    student_courses: DataFrame, popularity: DataFrame, num_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return each student's ``peer_group`` and ``courses`` count, and the ``peers`` count per group and course.

    Each course starts with its own label. In each iteration, students are labelled by a weighted vote of their
    courses, then courses take the most common label among their students. Votes are weighted by the inverse square
    root of course size, so that a very popular course does not collapse all groups into one. Integer weights make
    the result independent of summation order.
    """
    if num_iterations < 1:
        raise ValueError("finding peer groups takes at least one pass")
    courses = popularity.selectExpr(
        "course_id", "students", "xxhash64(course_id) AS peer_group"
    )
    for _ in range(num_iterations):
        label_weights = (
            join_lookups(student_courses, Lookup(courses, "course_id"))
            .groupBy("student_id", "peer_group")
            .agg(
                F.expr("sum(bigint(1e9 / sqrt(students))) AS weight"),
                F.expr("count(*) AS courses"),
            )
        )
        student_labels = label_weights.groupBy("student_id").agg(
            F.expr("max(struct(weight, peer_group)).peer_group AS peer_group"),
            F.expr("sum(courses) AS courses"),
        )
        students = materialize(student_labels, "peer-groups")
        labelled_enrollments = join_lookups(
            student_courses, Lookup(students.drop("courses"), "student_id")
        )
        peer_counts = materialize(
            labelled_enrollments.groupBy("course_id", "peer_group").agg(
                F.expr("count(*) AS peers")
            ),
            "peer-votes",
        )
        courses = peer_counts.groupBy("course_id").agg(
            F.expr("sum(peers) AS students"),
            F.expr("max(struct(peers, peer_group)).peer_group AS peer_group"),
        )
    return students, peer_counts


def _get_candidate_ranks(
    students: DataFrame, ranked: DataFrame, top_k: int
) -> DataFrame:
    """Return the ranks to look up as recommendation candidates for each student.

    For a student with n courses, the first n + ``top_k`` entries of a ranking contain at least ``top_k`` new courses.
    The global ranking, which starts at rank 1, is used only if the peer group's ranking has fewer entries than that.
    """
    group_bounds = ranked.groupBy("peer_group").agg(
        F.expr("min(place) AS top"), F.expr("count(*) AS size")
    )
    depth_expr = f"(courses + {top_k})"
    rank_ranges = join_lookups(students, Lookup(group_bounds, "peer_group")).selectExpr(
        "student_id",
        f"""stack(2,
            false, top, top + least(size, {depth_expr}) - 1,
            true, 1L, if(size < {depth_expr}, {depth_expr}, NULL)
        ) AS (overall, first_place, last_place)""",
    )
    chunks = rank_ranges.selectExpr(
        "*", f"explode(sequence(first_place, last_place, {_RANKS_PER_CHUNK}L)) AS piece"
    )
    rank_expr = f"explode(sequence(piece, least(piece + {_RANKS_PER_CHUNK - 1}, last_place))) AS place"
    return chunks.repartition("student_id", "piece").selectExpr(
        "student_id", "overall", rank_expr
    )
