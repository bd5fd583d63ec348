"""Resolve student ids that the registry has merged, and detect likely duplicates."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.graph import connected_components, resolve_roots
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize

# Rows that share a match key are treated as the same person. Only ASCII letters are lowercased, as mail servers do.
# JSON encoding preserves name boundaries, so "Ann Marie" + "Lee" does not match "Ann" + "Marie Lee".
_EMAIL_MATCH_KEY = f"if(contains(email, '@'), 'email ' || translate(email, '{ascii_uppercase}', '{ascii_lowercase}'), NULL)"
_NAME_DOB_MATCH_KEY = """
    if(first_name <> '' AND last_name <> '', 'born ' || string(dob) || to_json(array(first_name, last_name)), NULL)
"""


def resolve_surviving_ids(merges: DataFrame) -> DataFrame:
    """Resolve each retired id to the surviving id at the end of its merge chain, with the number of ``hops``.

    An id merged more than once follows its latest merge. Undated merges count as the earliest, and ties go to the
    smaller id. Both results are null if the chain leads to a cycle.
    """
    latest_first_key = (
        "struct(merged_on IS NULL, -unix_date(merged_on), new_student_id)"
    )
    edges = (
        merges.filter("old_student_id <> new_student_id")
        .groupBy(F.expr("old_student_id AS node"))
        .agg(F.expr(f"min({latest_first_key}).new_student_id AS target"))
    )
    return resolve_roots(edges).toDF("old_student_id", "surviving_student_id", "hops")


def remap_retired_student_ids(enrollments: DataFrame, merges: DataFrame) -> DataFrame:
    """Return all enrollments, replacing retired student ids with surviving ids and keeping the old id in ``retired_id``.

    Retired ids are not on any roster, so a load would otherwise quarantine these rows.
    """
    id_mapping = (
        resolve_surviving_ids(merges)
        .dropna()
        .selectExpr("old_student_id AS student_id", "surviving_student_id")
    )
    remapped_columns = {
        "student_id": F.coalesce("surviving_student_id", "student_id"),
        "retired_id": F.expr("if(surviving_student_id IS NULL, NULL, student_id)"),
    }
    joined = join_lookups(enrollments, Lookup(id_mapping, "student_id", "left"))
    return joined.withColumns(remapped_columns).selectExpr(
        *enrollments.columns, "retired_id"
    )


def cluster_duplicate_students(students: DataFrame) -> DataFrame:
    """Return each student id with the smallest id (``person_id``) and the size of its connected component.

    Ids are linked by a shared email address, or by a shared full name and birth date. Each id is linked only to the
    smallest id with the same match key, so the edge count is linear rather than quadratic in the ids sharing a key.
    """
    valid_students = students.filter("student_id IS NOT NULL")
    match_keys = valid_students.selectExpr(
        "student_id", f"stack(2, {_EMAIL_MATCH_KEY}, {_NAME_DOB_MATCH_KEY}) AS clue"
    ).filter("clue IS NOT NULL")
    id_bounds = match_keys.groupBy("clue").agg(
        F.expr("min(student_id) AS smallest"), F.expr("max(student_id) AS largest")
    )
    shared_keys = materialize(
        id_bounds.filter("smallest <> largest").drop("largest"), "shared-clues"
    )
    edges = join_lookups(match_keys, Lookup(shared_keys, "clue")).selectExpr(
        "student_id AS one", "smallest AS other"
    )

    components = connected_components(edges).toDF("student_id", "person_id")
    cluster_sizes = components.groupBy("person_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    clusters = join_lookups(components, Lookup(cluster_sizes, "person_id")).unionByName(
        cluster_sizes.selectExpr("*", "person_id AS student_id")
    )
    all_students = (
        valid_students.select("student_id")
        .distinct()
        .join(clusters, "student_id", "left")
    )
    return all_students.selectExpr(
        "student_id",
        "coalesce(person_id, student_id) AS person_id",
        "coalesce(group_size, 1) AS group_size",
    )
