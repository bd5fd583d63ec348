"""Tests for reading and writing WARC files. The pages and archives defined here are synthetic, some deliberately corrupt."""

import gzip
import zlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from rollbook.llm import warc_writer
from rollbook.llm.definitions import ARCHIVED_PAGES_SQL
from rollbook.llm.queries import archived_pages
from rollbook.llm.warc_reader import assemble_captures, read_records
from rollbook.llm.warc_writer import write_archives
from tests.llm.corpus import (
    PAGE_SCHEMA,
    generate_text,
    read_sample_rows,
    run_duckdb_query,
    with_colliding_columns,
    write_table,
)
from tests.support import assert_same_rows, collect_multiset, make_df

NOW = datetime(2027, 1, 4)
PAGES = [
    *(
        (page_id, f"http://copy.example/{page_id}", "é" * 50)
        for page_id in range(5040, 5000, -1)
    ),
    (6001, "http://small.example/", "x" * 99),
    (6002, "http://small.example/", "x" * 99),
    (6003, None, None),
    (6004, "", ""),
    (
        6005,
        "http://a.example/ b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀\r\n\r\n",
    ),
    (6006, "http://long.example/?q=ü", generate_text("page", 200_000)),
]


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    headers = [f"warc-type: {record_type}", f"WARC-Record-ID:\r\n  <{record_id}>"]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages(shuffling, tmp_path):
    pages = [*PAGES, PAGES[-2], PAGES[0], (None, "http://nameless.example/", "é" * 50)]
    pages_df = with_colliding_columns(
        make_df(shuffling, PAGE_SCHEMA, pages).repartition(3), "payload", "digest"
    )
    assert write_archives(pages_df, str(tmp_path / "the archives"), NOW) == 3 * len(
        pages
    )
    captures = assemble_captures(read_records(shuffling, str(tmp_path))).collect()

    payloads = {capture.capture_id: capture.response.payload for capture in captures}
    actual = Counter(
        (
            capture.metadata[0].fields.get("page-id"),
            payloads[capture.response.refers_to or capture.capture_id].decode(),
        )
        for capture in captures
    )
    assert actual == Counter(
        (page_id and str(page_id), html or "") for page_id, _, html in pages
    )
    assert Counter(capture.response.record_type for capture in captures) == {
        "revisit": 41,
        "response": 8,
    }
    assert "GET /?q=ü HTTP/1.1\r\nHost: long.example" in {
        capture.request.http_head for capture in captures
    }


def test_retried_task_writes_each_record_once_as_separate_gzip_member(
    spark, tmp_path, monkeypatch
):
    def write_with_transient_failure(output_dir, batches):
        def yield_then_fail_first_attempt():
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                # Simulate a killed task, which cannot clean up its partial file.
                (tmp_path / "_killed.pending").write_bytes(b"half a record")
                raise OSError("executor lost")

        return warc_writer._write_file(output_dir, yield_then_fail_first_attempt())

    monkeypatch.setattr(warc_writer, "_write_file", write_with_transient_failure)
    write_archives(make_df(spark, PAGE_SCHEMA, PAGES[:5]), str(tmp_path), NOW)
    assert (
        list(tmp_path.glob("*.pending"))
        and read_records(spark, str(tmp_path)).count() == 15
    )
    first_member = zlib.decompressobj(31).decompress(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_assembles_captures_across_files_with_links_in_either_direction(
    spark, tmp_path
):
    (tmp_path / "one.warc").write_bytes(
        record("warcinfo", "info")
        + record("response", "a", "a-request", "a-note", block=b"first")
        + record("request", "b-request", "b")
        + record("request", "b-retry", "b")
        + record("metadata", "b-note", "b-request")
        + record("request", "unanswered")
        + record("resource", "alone")
    )
    capture_a_records = (
        record("request", "a-request", "a")
        + record("metadata", "a-note")
        + record("metadata", "a-links", "a")
    )
    remaining_records = record("revisit", "b") + record("metadata", "why", "unanswered")
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(capture_a_records + remaining_records)
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    select_exprs = (
        "request.record_id",
        "size(requests)",
        "array_join(metadata.record_id, '')",
    )
    assert collect_multiset(
        captures_df, "capture_id", "response.payload_bytes", *select_exprs
    ) == {
        ("<a>", 5, "<a-request>", 1, "<a-links><a-note>"): 1,
        ("<b>", 0, "<b-request>", 2, "<b-note>"): 1,
        ("<unanswered>", None, "<unanswered>", 1, "<why>"): 1,
        ("<alone>", 0, None, 0, ""): 1,
    }


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record("response", "a", block=b"0123456789")[:-8], "is cut off"),
        (record("response", "a") + b"stray bytes\r\n", "does not start"),
        (b"WARC/1.1\r\nWARC-Type: response\r\n\r\n", "no valid length"),
    ],
)
def test_corrupt_archive_fails_job(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("with_pages", [True, False], ids=["pages", "empty"])
def test_archived_pages_matches_sql_definition(spark, sample, tmp_path, with_pages):
    pages = (
        [*read_sample_rows(sample, "pages", "page_id", "url", "html"), *PAGES]
        if with_pages
        else []
    )
    data_dir = write_table(tmp_path, "pages", PAGE_SCHEMA, pages)
    assert_same_rows(
        archived_pages(spark, data_dir).toArrow(),
        run_duckdb_query(data_dir, "pages", ARCHIVED_PAGES_SQL),
    )
