from datetime import datetime

from rollbook.model import ENROLLMENT_CHANGES, ENROLLMENTS
from rollbook.plans.loading import queries
from rollbook.plans.loading.change_merge import (
    MERGED_ENROLLMENTS,
    bootstrap_enrollments,
    merge_changes,
)
from tests.awkward import generate_edge_case_exports
from tests.campus import make_enrollment
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    make_df,
    write_exports,
)


def change(change_id, op, key, hour):
    changed_at = datetime(2026, 4, 1, hour)
    return (change_id, op, changed_at, changed_at, *make_enrollment(key))


def test_merge_counts_inserted_updated_and_deleted_ids(spark, store, tmp_path):
    existing_rows = [
        make_enrollment(key)
        for key in ("kept", "kept", "edited", "edited", "removed", None)
    ]
    bootstrap_enrollments(
        f"{write_exports(tmp_path / 'exports', {ENROLLMENTS: existing_rows})}/enrollments.parquet",
        store,
    )
    change_log = [
        change(1, "U", "edited", 9),
        change(2, "U", "edited", 9),
        change(3, "D", "edited", 8),
        change(4, "D", "removed", 9),
        change(5, "U", "new", 9),
        change(6, "D", "unknown", 9),
        change(7, "D", None, 9),
    ]
    assert merge_changes(make_df(spark, ENROLLMENT_CHANGES, change_log), store)[1:] == (
        1,
        1,
        1,
    )

    replay_result = merge_changes(
        make_df(spark, ENROLLMENT_CHANGES, [*change_log, change(8, "I", "removed", 7)]),
        store,
    )
    assert replay_result[1:] == (0, 0, 0)
    merged_rows = collect_multiset(
        replay_result.release.read(MERGED_ENROLLMENTS.name),
        "enrollment_id",
        "last_change_id",
    )
    assert merged_rows == {
        ("kept", None): 2,
        (None, None): 1,
        ("edited", 2): 1,
        ("new", 5): 1,
    }


def test_overlapping_out_of_order_batches_match_full_log_merge(spark, store, tmp_path):
    tables = generate_edge_case_exports(seed=4)
    export_dir = write_exports(tmp_path / "exports", tables)
    change_log = tables[ENROLLMENT_CHANGES]
    bootstrap_enrollments(f"{export_dir}/enrollments.parquet", store)
    for batch in (change_log[300:], change_log[:150], change_log[100:350]):
        release = merge_changes(
            make_df(spark, ENROLLMENT_CHANGES, batch), store
        ).release
    assert_matches_sql_definition(
        release.read(MERGED_ENROLLMENTS.name),
        queries.enrollment_change_merge,
        export_dir,
    )
