"""Tests that streaming reads apply the same CSV validation as batch loads. The malformed records are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.model import COURSES, ENROLLMENT_CHANGES
from rollbook.sources.csv_files import write_csv
from rollbook.sources.csv_split import read_and_validate_records
from rollbook.sources.exports import Exports
from rollbook.streaming import jobs, queries
from rollbook.streaming.sink import StoreSink
from tests.awkward import generate_edge_case_exports
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    make_df,
    write_exports,
)

HEADER = "a,b,c,d\n"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "the exports" / "courses.csv"
    input_dir.mkdir(parents=True)
    return input_dir


def ingest_courses_stream(store, input_dir):
    sink = StoreSink(
        store, "courses", lambda draft, batch_df: draft.append("courses", batch_df)
    )
    return collect_multiset(
        sink.catch_up(
            Exports(store.spark, str(input_dir.parent), "csv").stream(COURSES)
        ).read("courses")
    )


def test_unclosed_quote_fails_stream_until_file_is_fixed(store, inbox):
    (inbox / "monday.csv").write_text(f'{HEADER}C1,Optics,3,"D1\nC2,Light,2,D1\n')
    with pytest.raises(
        StreamingQueryException, match=r"\(quoting\) in record 2 of .*monday.csv"
    ):
        ingest_courses_stream(store, inbox)
    assert store.latest().number == 0

    (inbox / "monday.csv").write_text(f'{HEADER}C1,Optics,3,"D1"\nC2,Light,2,D1\n')
    assert ingest_courses_stream(store, inbox) == {
        ("C1", "Optics", 3, "D1"): 1,
        ("C2", "Light", 2, "D1"): 1,
    }


def test_ingests_each_file_exactly_once_regardless_of_name(store, inbox):
    assert not ingest_courses_stream(store, inbox)
    (inbox / "week 1.csv").write_text(f'{HEADER}C1,"two\nlines",3,\n')
    assert ingest_courses_stream(store, inbox) == {("C1", "two\nlines", 3, None): 1}

    for filename, records in {
        "week [1].csv": "C2,,,\n",
        "week*{%20}+.csv": "C3,,,\n",
        "no records.csv": "",
    }.items():
        (inbox / filename).write_text(HEADER + records)
    assert sorted(
        course[0] for course in ingest_courses_stream(store, inbox).elements()
    ) == ["C1", "C2", "C3"]


def test_csv_and_parquet_change_logs_produce_same_result(spark, store, tmp_path):
    changes = generate_edge_case_exports(seed=6)[ENROLLMENT_CHANGES]
    export_dir = write_exports(tmp_path / "exports", {ENROLLMENT_CHANGES: changes})
    write_csv(
        make_df(spark, ENROLLMENT_CHANGES, changes),
        f"{export_dir}/enrollment_changes.csv",
    )
    exports = Exports(spark, export_dir, "csv")
    assert collect_multiset(exports.read(ENROLLMENT_CHANGES)) == Counter(changes)
    assert_matches_sql_definition(
        jobs.PORTAL_ENROLLMENTS.catch_up(exports, store),
        queries.stream_enrollment_upsert,
        export_dir,
    )


def test_timestamps_must_be_valid_complete_and_timezone_naive(spark, tmp_path):
    valid = ["2026-03-08T02:30:00", "2026-03-08 02:30:00.000000"]
    invalid = [
        "2026-03-08",
        "2026-03-08T25:00:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08T02:30:00.0000001",
    ]
    records = (
        ",".join(text * (name == "changed_at") for name in ENROLLMENT_CHANGES.columns)
        for text in valid + invalid
    )
    (tmp_path / "log.csv").write_text(HEADER + "\n".join(records))
    validated_df = read_and_validate_records(
        spark, str(tmp_path / "log.csv"), ENROLLMENT_CHANGES
    )
    assert collect_multiset(validated_df, "changed_at", "reason") == {
        (datetime(2026, 3, 8, 2, 30), None): 2,
        (None, "value"): 4,
    }
