"""Tests for CSV parsing, staging and export. The malformed records are synthetic."""

from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest

from rollbook.errors import ConstraintViolation
from rollbook.model import COURSES, CSV_RECORDS, ENROLLMENTS, EXPORTS
from rollbook.plans.loading import staging, steps
from rollbook.plans.quality.audits import reconcile_staging
from rollbook.plans.quality.checks import profile_columns
from rollbook.plans.reporting.export import get_current_export_path, export_csv
from rollbook.sources.csv_files import read_csv, write_csv
from rollbook.sources.csv_records import parse_records
from rollbook.sources.exports import Exports
from tests.awkward import EDGE_CASE_STRINGS, generate_edge_case_exports
from tests.support import collect_multiset, make_df


def make_csv_records(spark, table, raw_records):
    rows = [
        ("file.csv", record_no, table.name, text)
        for record_no, text in enumerate(["header", *raw_records], start=1)
    ]
    return make_df(spark, CSV_RECORDS, rows)


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    strings = [None, "\r", "\x00", "\x01", "\\N", '""', "\t", *EDGE_CASE_STRINGS]
    rows = [
        (a, b, datetime(2026, 3, 8, 2, 30, 0, 1)) for a, b in product(strings, strings)
    ] + [(None,) * 3]
    source_df = make_df(spark, "one string, other string, moment timestamp_ntz", rows)
    write_csv(source_df, str(tmp_path / "texts"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "texts"), source_df.schema)
    ) == Counter(rows)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_distinguishes_nulls_empty_strings_and_quotes(
    spark, tmp_path, multiline, ending
):
    lines = [
        "Id,Name,Credits,Department",
        'C1,"x ""y"", z",3,',
        '#2,"",,NULL',
        ",,,",
        "",
    ]
    (tmp_path / "courses.csv").write_bytes(ending.join(lines).encode())
    df = read_csv(
        spark, str(tmp_path / "courses.csv"), COURSES.schema, multiline=multiline
    )
    assert set(collect_multiset(df)) == {
        ("C1", 'x "y", z', 3, None),
        ("#2", "", None, "NULL"),
        (None,) * 4,
    }


@pytest.mark.parametrize(
    ("record", "reason", "file_format"),
    [
        ("C1,Optics,three,D1", "value", "csv"),
        ("C1,Optics,3", "field_count", "csv"),
        ("C1,Optics,3,D1,", "field_count", "csv"),
        ("", "field_count", "csv-lines"),
        ('C1,"Opt"ics,3,D1', "quoting", "csv"),
        ('C1,Ma"th,3,D1', "quoting", "csv"),
        ('C1,Optics,3,"D1', "quoting", "csv"),
        ('C1,Optics,3,"D1', "quoting", "csv-lines"),
    ],
)
def test_malformed_record_fails_staging(
    spark, store, tmp_path, record, reason, file_format
):
    (tmp_path / "courses.csv").write_text(
        f"a,b,c,d\nC0,Sound,1,D1\n{record}\nC2,Light,2,D1\n"
    )
    with pytest.raises(
        ConstraintViolation, match=rf"\({reason}\) in record 3 of .*courses.csv"
    ):
        steps.stage(store.draft(), Exports(spark, str(tmp_path), file_format), COURSES)
    assert store.latest().number == 0


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_file_is_split_across_partitions(shuffling, tmp_path, ending):
    names = [*EDGE_CASE_STRINGS, "\n" * 3000, 'a\r\n"\n"b\r']
    rows = [(f"C{i}", names[i % len(names)], i, None) for i in range(100)]
    records = [
        f"""{key},"{name.replace('"', '""')}",{credits},"""
        for key, name, credits, _ in rows
    ]
    (tmp_path / "courses.csv").write_bytes(ending.join(["a,b,c,d", *records]).encode())
    shuffling.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    exports = Exports(shuffling, str(tmp_path), "csv")
    df = exports.read(COURSES)
    assert (
        collect_multiset(df) == Counter(rows)
        and len(collect_multiset(df, "spark_partition_id()")) > 1
    )
    assert exports.count(COURSES) == len(rows)


def test_staging_matches_source_and_reconciles_row_counts(spark, store, tmp_path):
    tables = generate_edge_case_exports(seed=5)
    for table in EXPORTS:
        write_csv(
            make_df(spark, table, tables[table]).coalesce(2),
            str(tmp_path / f"{table.name}.csv"),
        )
    exports = Exports(spark, str(tmp_path), "csv")
    release = staging.stage_exports(exports, store)
    for table in EXPORTS:
        assert collect_multiset(release.read(table.staging.name)) == Counter(
            tables[table]
        )

    reported_counts = {table.name: len(tables[table]) for table in EXPORTS} | {
        "courses": 1
    }
    with pytest.raises(ConstraintViolation, match="stg_courses"):
        staging.stage_exports(exports, store, reported_counts)
    assert store.latest() == release

    (tmp_path / "courses.csv" / "overlooked.csv").write_text("a,b,c,d\nC0,Sound,1,D1\n")
    (tmp_path / "departments.csv" / "cut-off.csv").write_text('a,b\nD0,"Sou')
    unreconciled_df = reconcile_staging(release, exports).filter("NOT reconciled")
    count_diffs = collect_multiset(
        unreconciled_df, "table_name", "source_rows - staged_rows"
    )
    assert set(count_diffs) == {("stg_courses", 1), ("stg_departments", None)}


def test_parse_records_reports_first_applicable_rejection_reason(spark):
    expected_reasons = {
        '"C1","a,""b""\nc","+007",""': None,
        "C1,,-2147483648,": None,
        'C1,"' + '""x' * 50_000 + '",3,D1': None,
        'C1,"open,3': "quoting",
        'C1, "padded",3,D1': "quoting",
        'C1,Optics,3,"D1"\n': "quoting",
        "": "field_count",
        "C1,Optics,three": "field_count",
        "," * 50_000: "field_count",
        'C1,Optics,"",D1': "value",
        "C1,Optics,3\n,D1": "value",
        "C1,Optics,2147483648,D1": "value",
        "C1,Optics,\N{ARABIC-INDIC DIGIT THREE},D1": "value",
    }
    parsed_rows = (
        parse_records(make_csv_records(spark, COURSES, expected_reasons), COURSES)
        .orderBy("record_no")
        .collect()
    )
    assert [row.reason for row in parsed_rows] == list(expected_reasons.values())
    assert [parsed_rows[0][name] for name in COURSES.columns] == [
        "C1",
        'a,"b"\nc',
        7,
        "",
    ]


def test_parse_records_requires_valid_iso_dates(spark):
    dates = [
        "2024-02-29",
        "2026-02-29",
        "2026-1-1",
        "0000-01-01",
        "2026-01-01 ",
        "2026-01-01T00:00",
    ]
    parsed_df = parse_records(
        make_csv_records(
            spark, ENROLLMENTS, (f",,,,{date_str},," for date_str in dates)
        ),
        ENROLLMENTS,
    )
    assert collect_multiset(parsed_df, "enrollment_date", "reason") == {
        (date(2024, 2, 29), None): 1,
        (None, "value"): 5,
    }


def test_malformed_records_are_quarantined_with_source_location(spark, store):
    release = staging.stage_records(
        make_csv_records(spark, COURSES, ["C1,Optics,3,D1", "C2"]), store
    )
    assert collect_multiset(release.read("stg_courses")) == {
        ("C1", "Optics", 3, "D1", "file.csv", 2): 1
    }
    assert collect_multiset(release.read(staging.MALFORMED_RECORDS)) == {
        ("file.csv", 3, "courses", "C2", "field_count"): 1
    }


def test_export_replaces_previous_version_only_on_success(spark, store):
    assert get_current_export_path(store, "numbers") is None
    export_csv(spark.range(5), store, "numbers")
    export_csv(spark.range(1), store, "numbers")
    with pytest.raises(Exception, match="lost"):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('lost')) AS id"),
            store,
            "numbers",
        )
    assert collect_multiset(
        read_csv(
            spark, get_current_export_path(store, "numbers"), spark.range(0).schema
        )
    ) == {(0,): 1}


def test_column_profile_includes_empty_tables(spark):
    rows = [("ab", 1), ("ab", None), ("", 1), (None, 2), ("\N{GRINNING FACE}", 2)]
    df = make_df(spark, "name string, size int", rows)
    assert set(
        collect_multiset(profile_columns({"full": df, "empty": df.limit(0)}))
    ) == {
        ("full", "name", 5, 1, 3, 5),
        ("full", "size", 5, 1, 2, None),
        ("empty", "name", 0, 0, 0, 0),
        ("empty", "size", 0, 0, 0, None),
    }
