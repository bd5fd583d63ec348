from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollbook.model import COURSE, DEPARTMENT, STUDENT
from rollbook.operators.screening import Snapshots
from rollbook.plans.history import queries as history_queries
from rollbook.plans.history.presence import presence_table, update_presence_flags
from rollbook.plans.loading import queries, steps
from rollbook.sources.store import Store
from tests.awkward import EXTRACT_DATES, generate_edge_case_exports
from tests.campus import student
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    make_df,
    write_exports,
)

BASE_TIMESTAMP = datetime(2026, 5, 4, 9)
DAY = timedelta(days=1)


def merge(store, dimension, snapshots):
    draft = steps.begin_load(store)
    steps.merge_dimension(draft, dimension, snapshots)
    return steps.publish_checked(draft).read(dimension.table.name)


def merge_roster(store, dimension, rows, run_time):
    return merge(
        store,
        dimension,
        Snapshots.single(make_df(store.spark, dimension.roster, rows), run_time),
    )


def merge_extracts(store, dimension, rows):
    return merge(
        store,
        dimension,
        Snapshots.dated(make_df(store.spark, dimension.extracts, rows)),
    )


def test_birth_date_updates_only_when_tracked_column_changes(store):
    old_dob = date(2005, 1, 1)
    new_dob = date(2005, 1, 2)
    merge_roster(store, STUDENT, [student("S1", dob=old_dob)], BASE_TIMESTAMP)
    unchanged_df = merge_roster(
        store, STUDENT, [student("S1", dob=new_dob, email="")], BASE_TIMESTAMP + DAY
    )
    assert collect_multiset(unchanged_df, "dob", "email", "updated_at") == {
        (old_dob, None, BASE_TIMESTAMP): 1
    }
    changed_df = merge_roster(
        store,
        STUDENT,
        [student("S1", dob=new_dob, name="ASH")],
        BASE_TIMESTAMP + 2 * DAY,
    )
    assert collect_multiset(changed_df, "student_sk", "dob", "is_current") == {
        (1, old_dob, False): 1,
        (2, new_dob, True): 1,
    }


def test_same_day_changes_create_zero_length_version(store):
    for credits, run_time in (
        (None, BASE_TIMESTAMP),
        (0, BASE_TIMESTAMP + DAY),
        (1, BASE_TIMESTAMP + DAY),
    ):
        versions_df = merge_roster(
            store, COURSE, [("C1", "Course", credits, None)], run_time
        )
    first_day = BASE_TIMESTAMP.date()
    second_day = (BASE_TIMESTAMP + DAY).date()
    assert set(
        collect_multiset(
            versions_df, "course_sk", "credits", "effective_date", "expiry_date"
        )
    ) == {
        (1, None, first_day, second_day),
        (2, 0, second_day, second_day),
        (3, 1, second_day, None),
    }


def test_department_merge_upserts_valid_rows_and_rejects_invalid_rows(store):
    merge_roster(
        store,
        DEPARTMENT,
        [(key, "Old") for key in ("D2", "D3", "D4", "D5")],
        BASE_TIMESTAMP,
    )
    roster = [
        ("D1", "New"),
        ("D2", "old"),
        ("D2", "old"),
        ("D3", None),
        ("D4", "This"),
        ("D4", "That"),
        (None, "None"),
    ]
    departments_df = merge_roster(store, DEPARTMENT, roster, BASE_TIMESTAMP + DAY)
    assert sorted(collect_multiset(departments_df).elements()) == [
        (1, "D2", "old", True, BASE_TIMESTAMP, BASE_TIMESTAMP + DAY),
        (2, "D3", "Old", True, BASE_TIMESTAMP, BASE_TIMESTAMP),
        (3, "D4", "Old", True, BASE_TIMESTAMP, BASE_TIMESTAMP),
        (4, "D5", "Old", True, BASE_TIMESTAMP, BASE_TIMESTAMP),
        (5, "D1", "New", True, BASE_TIMESTAMP + DAY, BASE_TIMESTAMP + DAY),
    ]
    rejects = collect_multiset(
        store.latest().read(DEPARTMENT.rejects.name), "department_id", "reason"
    )
    assert rejects == {
        ("D3", "no_name"): 1,
        ("D4", "conflicting_rows"): 2,
        (None, "no_id"): 1,
    }
    load_record = steps.LoadRecord.of(store.latest(), DEPARTMENT.table)
    assert (
        load_record.inserted_rows,
        load_record.updated_rows,
        load_record.rejected_rows,
    ) == (1, 1, 4)


def test_late_extract_does_not_override_newer_unchanged_extract(store):
    january, march, may = (date(2026, month, 1) for month in (1, 3, 5))
    merge_extracts(
        store,
        DEPARTMENT,
        [("D2", "A", january), ("D2", "A", may), (None, "No id", may)],
    )
    late_rows = [("D2", "Old", march), ("D1", "Only then", march), ("D3", None, march)]
    for batch in (late_rows, [*late_rows, ("D2", "Already loaded", may)]):
        departments_df = merge_extracts(store, DEPARTMENT, batch)
        assert set(
            collect_multiset(departments_df, "department_sk", "department_name")
        ) == {(1, "A"), (2, "Only then")}
        assert collect_multiset(
            store.latest().read(DEPARTMENT.rejects.name), "reason"
        ) == {("no_id",): 1, ("no_name",): 1}


def test_late_extract_corrects_history_and_preserves_surrogate_keys(store):
    january = date(2026, 1, 1)
    march = date(2026, 3, 1)
    merge_extracts(
        store, COURSE, [(key, "Course", 1, None, january) for key in ("C1", "C2")]
    )
    merge_roster(
        store,
        COURSE,
        [("C1", "Course", 1, None), ("C2", "Course", 2, None)],
        BASE_TIMESTAMP,
    )
    versions_df = merge_extracts(
        store, COURSE, [(key, "Course", 2, None, march) for key in ("C1", "C2")]
    )
    assert sorted(
        collect_multiset(
            versions_df,
            "course_sk",
            "course_id",
            "credits",
            "effective_date",
            "expiry_date",
        ).elements()
    ) == [
        (1, "C1", 1, january, march),
        (2, "C2", 1, january, march),
        (3, "C2", 2, march, None),
        (4, "C1", 2, march, BASE_TIMESTAMP.date()),
        (5, "C1", 1, BASE_TIMESTAMP.date(), None),
    ]


def test_incremental_presence_flags_match_full_recompute(spark, store, tmp_path):
    tables = generate_edge_case_exports(seed=3)
    tables[STUDENT.extracts].append((*student(None), date(2026, 3, 3)))
    for cutoff_date in (*EXTRACT_DATES[1:], date.max):
        extracts_df = make_df(
            spark,
            STUDENT.extracts,
            [row for row in tables[STUDENT.extracts] if row[-1] <= cutoff_date],
        )
        release = update_presence_flags(extracts_df, store, STUDENT)
    flags_df = release.read(presence_table(STUDENT).name)
    assert_matches_sql_definition(
        flags_df,
        history_queries.soft_delete_students,
        write_exports(tmp_path / "exports", tables),
    )

    late_rows = [(*student("only in the late one"), date(2026, 4, 4))]
    flags_df = update_presence_flags(
        make_df(spark, STUDENT.extracts, late_rows), store, STUDENT
    ).read(presence_table(STUDENT).name)
    tables[STUDENT.extracts] += late_rows
    assert_matches_sql_definition(
        flags_df,
        history_queries.soft_delete_students,
        write_exports(tmp_path / "with-late", tables),
    )


def test_version_history_is_sorted_by_student_and_effective_date(shuffling, data_dir):
    versions = history_queries.version_history(
        shuffling, str(data_dir / "sf0.01")
    ).collect()
    sort_keys = [(version.student_id, version.effective_date) for version in versions]
    assert sort_keys == sorted(sort_keys) and len(dict(sort_keys)) < len(sort_keys)


COURSE_ROWS = st.tuples(
    st.sampled_from(["C1", "C2", "C3", "C10", None]),
    st.sampled_from(["Optics", "optics", None]),
    st.sampled_from([0, None]),
    st.sampled_from(["D1", "", None]),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(COURSE_ROWS, min_size=3, max_size=6), min_size=3, max_size=3))
def test_scd2_merge_matches_row_by_row_reference(spark, rosters):
    store = Store.scratch(spark, "property")
    expected_versions = []
    for day_offset, roster in enumerate(rosters):
        run_time = BASE_TIMESTAMP + day_offset * DAY
        actual_df = merge_roster(store, COURSE, roster, run_time)
        for key in sorted({row[0] for row in roster} - {None}):
            row, *conflicting_rows = {row for row in roster if row[0] == key}
            current_versions = [
                version
                for version in expected_versions
                if version[1] == key and version[-1] is None
            ]
            is_unchanged = any(
                (*old[2:4], old[4] or "") == (*row[1:3], row[3] or "")
                for old in current_versions
            )
            if conflicting_rows or row[1] is None or is_unchanged:
                continue
            for version in current_versions:
                version[-1] = run_time.date()
            expected_versions.append(
                [len(expected_versions) + 1, *row, run_time.date(), None]
            )
    assert collect_multiset(actual_df, *COURSE.table.columns[:7]) == dict.fromkeys(
        map(tuple, expected_versions), 1
    )
