"""Tests that streaming jobs match their SQL definitions across out-of-order input, micro-batches and restarts."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from rollbook.defaults import PERIOD, RUN_TIME
from rollbook.model import COURSE_KEYS, ENROLLMENTS, FACT_REJECTS, FACTS, STUDENT
from rollbook.operators.rows import sum_by
from rollbook.plans.loading import steps
from rollbook.plans.loading.warehouse import (
    load_fact_star,
    load_warehouse,
    reset_warehouse,
)
from rollbook.plans.quality import audits
from rollbook.plans.quality.queries import fact_rejects
from rollbook.sources.exports import Exports
from rollbook.streaming import jobs, queries
from rollbook.streaming.sink import IncrementalTable
from tests.awkward import EXTRACT_DATES, generate_edge_case_exports
from tests.campus import make_enrollment, make_tiny_campus
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    append_export_file,
    write_exports,
)

TABLES = generate_edge_case_exports(seed=6)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"), TABLES)


@pytest.fixture
def run_with_stops(spark, store, folder, tmp_path):
    """Return a runner that feeds a job three files, injecting failures just after one publish and before another."""

    def run(job, rows):
        sink = job.make_sink(store, Exports(spark, folder))
        input_dir = tmp_path / "inbox"

        def fail_before_publish(draft):
            raise ConnectionError("stopped")

        def fail_after_publish(draft):
            sink.publish(draft)
            raise ConnectionError("stopped")

        append_export_file(input_dir, job.source, rows[0::3])
        append_export_file(input_dir, job.source, rows[1::3])
        source_stream = Exports(spark, str(input_dir)).stream(
            job.source, files_per_batch=1
        )
        for failing_publish in (fail_after_publish, fail_before_publish):
            with pytest.raises(StreamingQueryException, match="stopped"):
                replace(sink, publish=failing_publish).catch_up(source_stream)
        append_export_file(input_dir, job.source, rows[2::3])
        return job.read(sink.catch_up(source_stream))

    return run


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.DEPARTMENT_SUMMARY, queries.stream_department_summary),
        (jobs.STUDENT_HISTORY, queries.stream_scd2_students),
        (jobs.PORTAL_ENROLLMENTS, queries.stream_enrollment_upsert),
        (jobs.DAILY_ACTIVITY, queries.stream_daily_activity),
        (jobs.GRADING_DELAY, queries.stream_grading_delay),
    ],
)
def test_job_processes_rows_exactly_once(folder, run_with_stops, job, query):
    assert_matches_sql_definition(
        run_with_stops(job, TABLES[job.source]), query, folder
    )


def test_streamed_facts_are_appended_after_batch_load(
    spark, store, folder, run_with_stops, tmp_path
):
    batch_rows = TABLES[ENROLLMENTS][:500]
    stream_rows = TABLES[ENROLLMENTS][500:]
    load_fact_star(
        Exports(
            spark, write_exports(tmp_path / "night", TABLES | {ENROLLMENTS: batch_rows})
        ),
        store,
        RUN_TIME,
    )
    assert_matches_sql_definition(
        run_with_stops(jobs.FACT_APPEND, stream_rows),
        queries.stream_fact_append,
        folder,
    )

    release = store.latest()
    assert_matches_sql_definition(release.read(FACT_REJECTS.name), fact_rejects, folder)
    fact_count = release.row_count(FACTS.name)
    assert collect_multiset(audits.get_key_ranges(release, [FACTS])) == {
        (FACTS.name, fact_count, 1, fact_count): 1
    }
    assert audits.broken_keys(release).isEmpty()


def test_sync_applies_changes_and_preserves_keys_of_unchanged_facts(
    spark, store, folder, run_with_stops
):
    initial_release = load_warehouse(Exports(spark, folder), store, RUN_TIME)
    changes = TABLES[jobs.WAREHOUSE_SYNC.source]
    assert_matches_sql_definition(
        run_with_stops(jobs.WAREHOUSE_SYNC, changes),
        queries.stream_warehouse_sync,
        folder,
    )

    changed_ids = {change[4] for change in changes}
    before, after = (
        collect_multiset(release.read(FACTS.name), "enrollment_id", "enrollment_sk")
        for release in (initial_release, store.latest())
    )
    assert set(before & after) == {
        fact for fact in before if fact[0] not in changed_ids
    }
    assert audits.broken_keys(store.latest()).isEmpty()


def test_files_are_ingested_exactly_once_across_loads_resets_and_checkpoint_loss(
    spark, store, tmp_path
):
    exports = Exports(
        spark, write_exports(tmp_path / "the exports", make_tiny_campus())
    )
    input_dir = Path(exports.folder)
    (input_dir / "enrollments.parquet").rename(tmp_path / "unused.parquet")

    def catch_up_and_get_ids():
        return sorted(
            collect_multiset(
                jobs.FACT_APPEND.catch_up(exports, store), "enrollment_id"
            ).elements()
        )

    append_export_file(input_dir, ENROLLMENTS, [make_enrollment("E1")])
    load_fact_star(exports, store, RUN_TIME)
    append_export_file(input_dir, ENROLLMENTS, [make_enrollment("E2")])
    assert catch_up_and_get_ids() == [("E1",), ("E2",)]

    Path(store.location, "streams").rename(tmp_path / "lost")
    append_export_file(input_dir, ENROLLMENTS, [make_enrollment("E3")])
    assert catch_up_and_get_ids() == [("E1",), ("E2",), ("E3",)]
    assert store.latest().parts(COURSE_KEYS) == store.release(1).parts(COURSE_KEYS)

    reset_warehouse(store)
    draft = store.draft()
    steps.load_dimensions(draft, exports, RUN_TIME, PERIOD)
    steps.publish_checked(draft)
    assert catch_up_and_get_ids() == [("E1",), ("E2",), ("E3",)]


def test_late_arriving_extracts_correct_scd2_history(spark, store, folder, tmp_path):
    for extract_date in (EXTRACT_DATES[i] for i in (1, 3, 0, 4, 2)):
        append_export_file(
            tmp_path,
            STUDENT.extracts,
            [row for row in TABLES[STUDENT.extracts] if row[-1] == extract_date],
        )
        history_df = jobs.STUDENT_HISTORY.catch_up(Exports(spark, str(tmp_path)), store)
        assert collect_multiset(
            history_df.filter("is_current"), "student_id"
        ) == dict.fromkeys(collect_multiset(history_df, "student_id"), 1)
    assert_matches_sql_definition(history_df, queries.stream_scd2_students, folder)


def test_job_starts_with_empty_source_and_processes_new_files(
    spark, store, folder, tmp_path
):
    job = jobs.DAILY_ACTIVITY
    exports = Exports(spark, str(tmp_path))
    (tmp_path / "enrollment_changes.parquet").mkdir()
    assert job.catch_up(exports, store).isEmpty()

    streaming_query = job.follow(exports, store, "200 milliseconds")
    try:
        for rows in (TABLES[job.source][:300], [], TABLES[job.source][200:]):
            append_export_file(tmp_path, job.source, rows)
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql_definition(
        job.read(store.latest()), queries.stream_daily_activity, folder
    )


def test_file_is_ingested_regardless_of_modification_time(
    spark, store, folder, tmp_path
):
    job = jobs.PORTAL_ENROLLMENTS
    exports = Exports(spark, str(tmp_path))
    append_export_file(tmp_path, job.source, TABLES[job.source][:200])
    job.catch_up(exports, store)
    os.utime(append_export_file(tmp_path, job.source, TABLES[job.source][200:]), (1, 1))
    assert_matches_sql_definition(
        job.catch_up(exports, store), queries.stream_enrollment_upsert, folder
    )


@pytest.mark.parametrize(
    ("job", "history"),
    [(jobs.GRADING_DELAY, "grading_events"), (jobs.DAILY_ACTIVITY, "counted_changes")],
)
def test_small_batch_skips_history_outside_its_id_range(
    spark, store, folder, job, history
):
    def process_batch(start, end):
        draft = store.draft()
        changes_df = spark.range(start, end).selectExpr(
            *(
                "id AS change_id",
                "'E' || id AS enrollment_id",
                "'I' AS op",
                "'' AS grade",
            ),
            *(
                f"timestamp_ntz'2026-03-01' AS {name}"
                for name in ("changed_at", "logged_at")
            ),
        )
        job.make_sink(store, Exports(spark, folder)).update(draft, changes_df)
        return draft.publish()

    (part,) = process_batch(100_000, 150_000).parts(history)
    # Corrupt the row data so that reading it fails, leaving the Parquet footer statistics intact.
    for path in Path(store.data_path(part.folder)).glob("*.parquet"):
        with path.open("r+b") as file:
            file.write(b"PAR1" + b"\xff" * 100)

    assert process_batch(200_000, 200_010).row_count(history) == 50_010
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        process_batch(100_000, 100_010)


def test_small_fact_batch_does_not_scan_existing_facts(spark, store, tmp_path):
    batch_tables = make_tiny_campus() | {
        ENROLLMENTS: [make_enrollment(f"E{i}") for i in range(100)]
    }
    initial_release = load_fact_star(
        Exports(spark, write_exports(tmp_path / "night", batch_tables)), store, RUN_TIME
    )
    (part,) = initial_release.parts(FACTS.name)
    # Corrupt the existing fact files so that reading them fails.
    for path in Path(store.data_path(part.folder)).glob("*.parquet"):
        path.write_bytes(b"\xff" * 100)

    append_export_file(tmp_path, ENROLLMENTS, [make_enrollment("E100")])
    facts_df = jobs.FACT_APPEND.catch_up(Exports(spark, str(tmp_path)), store)
    assert collect_multiset(
        store.latest().read(FACTS.name, skip_parts=1), "enrollment_id", "enrollment_sk"
    ) == {("E100", 101): 1}
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        facts_df.collect()


def test_incremental_table_compacts_small_parts_without_rewriting_large_ones(
    spark, store
):
    table = IncrementalTable("totals", lambda df: sum_by(["id"], ["total"], df))
    oldest_parts = set()
    for start, end in [(0, 1_000), *((i, i + 2) for i in range(8))]:
        draft = store.draft()
        table.add(
            draft,
            spark.range(start, end, numPartitions=1).selectExpr("id", "1L AS total"),
        )
        release = draft.publish()
        assert len(release.parts("totals")) <= 3
        oldest_parts.add(release.parts("totals")[0])
    assert len(oldest_parts) == 1
    assert collect_multiset(table.read(release), "total") == {
        (1,): 991,
        (2,): 2,
        (3,): 7,
    }
