from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from rollbook.errors import ConstraintViolation, RollbookError
from rollbook.functions.dates import Period
from rollbook.model import (
    COURSES,
    DEPARTMENT,
    DEPARTMENTS,
    ENROLLMENTS,
    EXTRACT_VERDICTS,
    FACT_REJECTS,
    FACTS,
    STUDENT,
    STUDENTS,
    UNDATED_FACTS,
)
from rollbook.plans.loading import migration, steps, strict, warehouse
from rollbook.plans.quality import audits
from rollbook.plans.reporting import views
from rollbook.plans.reporting.star import LiveStar, PublishedStar
from rollbook.sources.exports import Exports
from rollbook.sources.store import Store
from tests.campus import make_enrollment, student, make_tiny_campus
from tests.support import collect_multiset, write_exports

START = datetime(2027, 1, 4)


@pytest.fixture
def exports_of(spark, tmp_path):
    """Return a factory that writes the tiny campus exports with the given table overrides."""
    counter = count()
    return lambda tables: Exports(
        spark,
        write_exports(
            tmp_path / f"exports-{next(counter)}", make_tiny_campus() | tables
        ),
    )


@pytest.fixture
def load(exports_of, store):
    """Return a function that loads the warehouse, advancing the run time by one day per call."""
    run_times = (START + timedelta(days=offset) for offset in count())
    return lambda tables, **options: warehouse.load_warehouse(
        exports_of(tables), store, next(run_times), **options
    )


def test_reload_joins_all_facts_to_current_dimension_versions(load):
    rows = [
        make_enrollment("moved"),
        make_enrollment("left", student="S2"),
        make_enrollment("withdrawn", course="C2"),
    ]
    course = ("C1", "Course", 3, "D2")
    other_course = ("C2", "Other", 1, "D2")
    first_release = load(
        {
            STUDENTS: [student("S1"), student("S2")],
            COURSES: [course, other_course],
            ENROLLMENTS: rows,
        }
    )
    second_release = load(
        {
            STUDENTS: [student("S1", department="D2")],
            COURSES: [course, course],
            ENROLLMENTS: rows,
        }
    )

    facts = collect_multiset(
        views.enrollment_fact(PublishedStar(second_release)),
        "enrollment_id",
        "student_department_id",
    )
    assert facts == {("moved", "D2"): 2, ("left", "D1"): 2}
    assert collect_multiset(second_release.read(FACT_REJECTS.name)) == {
        (*rows[2], "no_course"): 1
    }
    assert sorted(
        collect_multiset(second_release.read(FACTS.name), "enrollment_sk")
    ) == [(1,), (2,), (3,), (4,)]
    load_record = steps.LoadRecord.of(second_release, FACTS)
    assert (load_record.rejected_rows, load_record.extra_rows) == (1, 2)
    changed_tables_df = audits.compare_releases(first_release, second_release).filter(
        "changed_rows > 0"
    )
    assert set(collect_multiset(changed_tables_df)) == {
        ("dim_students", 2, 3, 3),
        ("fact_enrollments", 3, 4, 5),
    }


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skewed_course_join_is_spread_across_partitions(
    shuffling, exports_of, store, broadcast_limit
):
    shuffling.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        make_enrollment("E1"),
        make_enrollment("E2", course="C2"),
        make_enrollment("E3", course="unknown"),
    ]
    courses = [("C1", "Course", 3, "D2")] * 50_001 + [("C2", "Other", 1, "D2")]
    exports = Exports(
        shuffling, exports_of({COURSES: courses, ENROLLMENTS: rows}).folder
    )
    shuffling.conf.set("spark.sql.shuffle.partitions", "8")

    live_facts_df = LiveStar.of(exports).fact_rows()
    assert (
        max(collect_multiset(live_facts_df, "spark_partition_id()").values())
        < 50_001 / 3
    )
    release = warehouse.load_fact_star(exports, Store(shuffling, store.location), START)
    for facts_df in (live_facts_df, release.read(FACTS.name)):
        assert collect_multiset(facts_df, "enrollment_id") == {
            ("E1",): 50_001,
            ("E2",): 1,
        }
    load_record = steps.LoadRecord.of(release, FACTS)
    assert (
        load_record.last_key,
        load_record.extra_rows,
        load_record.rejected_rows,
    ) == (50_002, 50_000, 1)


def test_load_failure_before_publish_leaves_warehouse_unchanged(
    load, store, monkeypatch
):
    before = load({})
    updated_tables = {STUDENTS: [student("S1", name="Cedar")]}

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(steps, "load_facts", raise_connection_error)
        load(updated_tables)
    assert store.latest() == before

    after = load(updated_tables)
    assert collect_multiset(
        after.read(STUDENT.table.name), "student_sk", "is_current"
    ) == {(1, False): 1, (2, True): 1}
    assert collect_multiset(after.read(FACTS.name), "enrollment_sk", "student_sk") == {
        (1, 2): 1
    }


def test_restart_resumes_partially_completed_load(exports_of, store):
    exports = exports_of({})
    partial_load = warehouse.prepare_load(exports, store, START)
    assert store.latest().number == 0
    assert not {store.data_path(folder) for folder in partial_load.folders()} & set(
        store.unused_folders()
    )

    release = warehouse.load_warehouse(
        exports, Store(store.spark, store.location), START
    )
    assert set(partial_load.folders()) < set(release.folders())
    assert collect_multiset(
        release.read(FACTS.name), "enrollment_sk", "student_sk"
    ) == {(1, 1): 1}


def test_restart_reloads_from_scratch_when_source_file_changes(exports_of, store):
    exports = exports_of({})
    warehouse.prepare_load(exports, store, START)
    write_exports(
        Path(exports.folder),
        make_tiny_campus() | {STUDENTS: [student("S1", name="Elm")]},
    )
    students_df = warehouse.prepare_load(exports, store, START).read(STUDENT.table.name)
    assert collect_multiset(students_df, "student_sk", "first_name") == {(1, "Elm"): 1}


def test_strict_load_reports_all_violations_and_does_not_publish(load, store):
    tables = {
        DEPARTMENTS: [("D1", None)],
        STUDENTS: [student("S1"), student("S2"), student("S2", name="Cedar")],
        ENROLLMENTS: [
            make_enrollment(None),
            make_enrollment("E2", grade="x" * 11),
            make_enrollment("E3", grade="A" + " " * 20),
        ],
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        load(tables, strict=True)
    assert str(exc_info.value).split("; ") == [
        "departments no_name: 1 rows",
        "enrollments no_id: 1 rows",
        "stg_enrollments too_wide grade: 1 rows",
        "students conflicting_rows: 2 rows",
    ]
    assert store.latest().number == 0


def test_key_violations_are_detected_and_block_publish(load, store):
    valid_release = load({ENROLLMENTS: [make_enrollment(f"E{i}") for i in range(70)]})
    draft = store.draft()
    students_df = draft.read(STUDENT.table.name)
    facts_df = draft.read(FACTS.name)
    draft.append(
        STUDENT.table.name,
        students_df.withColumn("student_sk", students_df.student_sk + 1),
    )
    invalid_key_columns = {
        "enrollment_sk": facts_df.enrollment_sk % 67,
        "course_sk": facts_df.enrollment_sk % 3 * 64 + 1,
    }
    draft.replace(FACTS.name, facts_df.withColumns(invalid_key_columns))

    assert set(collect_multiset(audits.broken_keys(draft))) == {
        ("dim_students", "student_id", 1, 0),
        ("dim_courses", "course_sk", 0, 2),
        ("fact_enrollments", "enrollment_sk", 3, 0),
    }
    reconciliation_df = audits.reconcile_facts(
        draft, draft.read(ENROLLMENTS.staging.name)
    )
    assert collect_multiset(reconciliation_df, "fact_rows", "linked_rows") == {
        (70, 23): 1
    }
    with pytest.raises(ConstraintViolation):
        steps.publish_checked(draft)
    assert store.latest() == valid_release


def test_backdated_load_requires_warehouse_reset(load, exports_of, store):
    load({})
    with pytest.raises(RollbookError, match="last changed"):
        warehouse.load_warehouse(exports_of({}), store, START - timedelta(seconds=1))
    reset_release = warehouse.reset_warehouse(store, Period.of_year(2024))
    assert steps.last_change(reset_release) == datetime.min
    for table in steps.WAREHOUSE_TABLES:
        assert reset_release.read(table.name).schema == table.schema
        assert reset_release.row_count(table.name) == (
            366 if table.name == "dim_date" else 0
        )


def test_rejected_extract_is_reported_and_can_be_backfilled(exports_of, store):
    extract_dates = [date(2026, month, 1) for month in (1, 2, 3)]
    invalid_extract = [
        ("D2", "Good"),
        ("D3", None),
        ("D4", "x" * 101),
        (None, "No id"),
        (None, "No id"),
    ]
    rows = [
        ("D1", "Old", extract_dates[0]),
        *((*row, extract_dates[1]) for row in invalid_extract),
        *[("D1", "New", extract_dates[2])] * 2,
    ]
    release = strict.load_extracts_strictly(
        exports_of({DEPARTMENT.extracts: rows}), store, [DEPARTMENT]
    )

    assert collect_multiset(
        release.read(DEPARTMENT.table.name), "department_id", "department_name"
    ) == {("D1", "New"): 1}
    violations_df = release.read(EXTRACT_VERDICTS).filter("broken_rule IS NOT NULL")
    assert set(collect_multiset(violations_df, "broken_rule", "row_count")) == {
        ("no_id", 2),
        ("no_name", 1),
        ("too_wide", 1),
    }

    corrected_exports = exports_of(
        {
            DEPARTMENT.extracts: [
                ("D1", "Between", extract_dates[1]),
                ("D2", "Good", extract_dates[1]),
            ]
        }
    )
    release = strict.load_extracts_strictly(corrected_exports, store, [DEPARTMENT])
    assert collect_multiset(release.read(DEPARTMENT.table.name), "department_name") == {
        ("New",): 1,
        ("Good",): 1,
    }
    report = collect_multiset(
        strict.strict_load_report(release, [DEPARTMENT]),
        "extract_date",
        "loaded",
        "current_rows",
    )
    assert set(report) == {
        (extract_dates[0], True, 1),
        (extract_dates[1], True, 2),
        (extract_dates[2], True, 2),
    }


def test_date_key_backfill_is_idempotent_and_supports_wider_period(exports_of, store):
    rows = [
        make_enrollment("E1"),
        make_enrollment("E2", day=date(2025, 12, 31)),
        make_enrollment("E3", day=None),
    ]
    legacy_release = migration.register_legacy_facts(
        exports_of({ENROLLMENTS: rows}).path(ENROLLMENTS), ENROLLMENTS, store
    )
    with pytest.raises(ConstraintViolation, match="2 facts"):
        migration.backfill_date_keys(store, strict=True)
    assert store.latest() == legacy_release

    for _ in range(2):
        release = migration.backfill_date_keys(store)
        assert collect_multiset(release.read(FACTS.name)) == {(*rows[0], 20260302): 1}
        assert collect_multiset(release.read(UNDATED_FACTS)) == {
            (*row, None): 1 for row in rows[1:]
        }
    extended_release = migration.backfill_date_keys(
        store, Period(date(2025, 1, 1), date(2026, 12, 31))
    )
    assert collect_multiset(extended_release.read(FACTS.name), "date_sk") == {
        (20260302,): 1,
        (20251231,): 1,
    }


def test_facts_quarantined_by_migration_are_not_restored_after_reload(load, store):
    load({})
    assert (
        migration.backfill_date_keys(store, Period.of_year(2025)).row_count(
            UNDATED_FACTS
        )
        == 1
    )
    load({})
    assert migration.backfill_date_keys(store).row_count(FACTS.name) == 1
