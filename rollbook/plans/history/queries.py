"""Predefined history reports over a folder of dated extracts."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import (
    COURSE,
    ENROLLMENTS,
    FACT_DIMENSIONS,
    INSTRUCTOR,
    STUDENT,
    STUDENT_MERGES,
    STUDENTS,
    VALIDITY_COLUMNS,
    Dimension,
)
from rollbook.operators.versions import (
    current_rows,
    assign_surrogate_keys,
    build_version_history,
)
from rollbook.plans.history import changes, point_in_time, presence
from rollbook.plans.loading.warehouse import backfill_history
from rollbook.sources.exports import Exports
from rollbook.sources.store import Store


def current_students(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of every student."""
    return _get_current_dimension_rows(Exports(spark, folder), STUDENT)


def current_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of every course."""
    return _get_current_dimension_rows(Exports(spark, folder), COURSE)


def current_instructors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of every instructor."""
    return _get_current_dimension_rows(Exports(spark, folder), INSTRUCTOR)


def student_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action that loading the current student roster would apply to each id in the dimension."""
    exports = Exports(spark, folder)
    return changes.detect_changes(
        exports.read(STUDENTS),
        build_version_history(exports.read(STUDENT.extracts), STUDENT),
        STUDENT,
    )


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered version history of the students that other ids were merged into."""
    exports = Exports(spark, folder)
    merge_target_ids = exports.read(STUDENT_MERGES).select("new_student_id")
    versions = build_version_history(
        changes.filter_by_ids(
            exports.read(STUDENT.extracts), merge_target_ids, STUDENT
        ),
        STUDENT,
    )
    report = versions.selectExpr(
        "student_id", "first_name", "last_name", *VALIDITY_COLUMNS, "department_id"
    )
    return report.orderBy("student_id", "effective_date")


def student_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change to a tracked student attribute, with the old and new values."""
    return changes.audit_trail(Exports(spark, folder).read(STUDENT.extracts), STUDENT)


def department_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Count student and instructor transfers between departments."""
    exports = Exports(spark, folder)
    return changes.department_transfers(
        {
            dimension: exports.read(dimension.extracts)
            for dimension in (STUDENT, INSTRUCTOR)
        }
    )


def point_in_time_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each enrollment to the student, course and instructor versions valid on its date."""
    exports = Exports(spark, folder)
    store = Store.scratch(spark, "warehouse")
    backfill_history(exports, store, FACT_DIMENSIONS)
    return point_in_time.load_facts_as_of(exports.read(ENROLLMENTS), store).selectExpr(
        *ENROLLMENTS.required,
        "student_effective_date",
        "course_effective_date",
        "instructor_effective_date",
        "student_department_id",
        "credits",
        "instructor_department_id",
    )


def credit_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each course's current credits with those in effect when its students enrolled."""
    exports = Exports(spark, folder)
    return point_in_time.credit_restatement(
        exports.read(ENROLLMENTS), exports.read(COURSE.extracts)
    )


def headcount_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count students per department at each month end."""
    return point_in_time.get_month_end_headcounts(
        Exports(spark, folder).read(STUDENT.extracts)
    )


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's transcript, with their name as of each enrollment date."""
    return point_in_time.build_transcripts(transcript_lines(spark, folder))


def transcript_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return transcripts as one row per enrollment, which scales to any number of enrollments per student."""
    exports = Exports(spark, folder)
    return point_in_time.build_transcript_lines(
        exports.read(ENROLLMENTS), exports.read(STUDENT.extracts)
    )


def soft_delete_students(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return flags showing whether each student seen in any extract is still on the roster."""
    extracts = Exports(spark, folder).read(STUDENT.extracts)
    release = presence.update_presence_flags(
        extracts, Store.scratch(spark, "presence"), STUDENT
    )
    return release.read(presence.presence_table(STUDENT).name)


def _get_current_dimension_rows(exports: Exports, dimension: Dimension) -> DataFrame:
    """Return the current rows and surrogate keys that a backfill of the extracts would produce."""
    return current_rows(
        assign_surrogate_keys(
            build_version_history(exports.read(dimension.extracts), dimension),
            dimension,
        ),
        dimension,
    )
