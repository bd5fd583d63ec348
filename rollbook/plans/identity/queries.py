"""Predefined identity resolution reports over a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import ENROLLMENTS, STUDENT_MERGES, STUDENTS
from rollbook.plans.identity import resolution
from rollbook.sources.exports import read_tables


def student_id_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surviving id for every student id that the registry has retired."""
    return resolution.resolve_surviving_ids(*read_tables(spark, folder, STUDENT_MERGES))


def repaired_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Return enrollments with retired student ids replaced by their surviving ids."""
    return resolution.remap_retired_student_ids(
        *read_tables(spark, folder, ENROLLMENTS, STUDENT_MERGES)
    )


def duplicate_student_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster student ids that likely belong to the same person, as candidates for merging."""
    return resolution.cluster_duplicate_students(*read_tables(spark, folder, STUDENTS))
