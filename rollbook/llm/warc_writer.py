"""Write web pages as WARC 1.1 archives (ISO 28500), deduplicating identical payloads."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import pack_with_row_key
from rollbook.llm.tasks import new_folder, ship_library, whole_file
from rollbook.llm.text import null_to_empty
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize

PAGE_ID_FIELD = "page-id"

# Standard WARC profile for a revisit record whose payload digest matches an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"
_COMPRESSION_LEVEL = 3


def write_archives(
    pages: DataFrame, path: str, fetched_at: datetime, min_revisit_bytes: int = 100
) -> int:
    """Write each page (``page_id``, ``url``, ``html``) as a capture into a new folder; return the number of records.

    A capture consists of a response or revisit record, plus a request record and a metadata record that reference it
    in ``WARC-Concurrent-To``. The metadata holds the page id. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id gets the response record and the others get revisit records.
    ``fetched_at`` is in UTC. Each task writes one file, with one gzip member per record, so ``path`` must be
    accessible from all executors.

    Null html is written as an empty payload, and payloads are never truncated. A null or empty url becomes
    ``about:blank``, and whitespace in a url is percent-encoded. Duplicate rows are written as separate captures. A
    null id sorts last and is omitted from the metadata. Other columns are ignored, and empty input writes no files.
    """
    folder = new_folder(pages.sparkSession, path)
    ship_library(pages.sparkSession)
    captures = pack_with_row_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "row_key",
        "original.page_id",
        _target_uri(F.col("original.url")).alias("uri"),
        null_to_empty("original.html").cast("binary").alias("payload"),
    )
    hashed_captures = captures.withColumn("digest", F.sha2("payload", 256))
    by_digest = hashed_captures.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    first_captures = by_digest.agg(
        F.expr("min(struct(row_key, uri)) AS stored"), F.expr("count(*) AS pages")
    )
    duplicate_payloads = materialize(
        first_captures.filter("pages > 1").drop("pages"), "repeated-payloads"
    )

    records = join_lookups(
        hashed_captures, Lookup(duplicate_payloads, "digest", "left")
    ).select(*_build_capture_records(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"))
    record_counts = records.mapInArrow(partial(_write_file, folder), "records bigint")
    return record_counts.selectExpr("coalesce(sum(records), 0)").first()[0]


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.when(url != "", url).otherwise("about:blank")


def _build_capture_records(date: str) -> list[Column]:
    """Build binary columns for a capture's request, response (or revisit) and metadata records."""
    row_key = F.col("row_key")
    uri = F.col("uri")
    first_capture = F.col("stored")
    payload = F.col("payload")
    is_revisit = F.coalesce(first_capture["row_key"] != row_key, F.lit(False))

    def build_record_id(
        record_type: str, key: Column = row_key, target_uri: Column = uri
    ) -> Column:
        """Build a name-based UUID that is stable across task retries."""
        digest = F.md5(
            F.concat_ws(
                " ", F.lit(record_type), F.lit(date), key.cast("string"), target_uri
            )
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_record(
        record_type: str, fields: Mapping[str, Column | str], block: Column
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        header = _build_header_block(
            "WARC/1.1", {**common_fields, **fields, "Content-Length": F.length(block)}
        )
        return F.concat(header, block, F.lit((2 * _CRLF).encode())).alias(record_type)

    extract_uri_part = partial(F.regexp_extract, uri, "://([^/?#]*)/?([^#]*)")
    request_header = _build_header_block(
        F.concat(F.lit("GET /"), extract_uri_part(2), F.lit(" HTTP/1.1")),
        {"Host": extract_uri_part(1)},
    )
    response_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length(payload),
        },
    )
    page_id_line = null_to_empty(
        F.concat(
            F.lit(f"{PAGE_ID_FIELD}: "), F.col("page_id").cast("string"), F.lit(_CRLF)
        )
    )
    concurrent_to = {"WARC-Concurrent-To": build_record_id("response")}
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit,
            build_record_id("response", first_capture["row_key"], first_capture["uri"]),
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, first_capture["uri"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
    }
    return [
        build_record(
            "request",
            {**concurrent_to, "Content-Type": "application/http; msgtype=request"},
            request_header,
        ),
        build_record(
            "response",
            response_fields,
            F.when(is_revisit, response_header).otherwise(
                F.concat(response_header, payload)
            ),
        ),
        build_record(
            "metadata",
            {**concurrent_to, "Content-Type": "application/warc-fields"},
            page_id_line.cast("binary"),
        ),
    ]


def _build_header_block(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    """Serialize a header block to bytes, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF)).cast("binary")


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        record.as_py()
        for batch in batches
        for capture in zip(*batch.columns)
        for record in capture
    )
    if (first_record := next(records, None)) is None:
        return
    record_count = 0
    with whole_file(
        folder, f"captures-{TaskContext.get().partitionId():07d}.warc.gz"
    ) as file:
        for record in chain([first_record], records):
            file.write(gzip.compress(record, _COMPRESSION_LEVEL, mtime=0))
            record_count += 1
    yield pa.record_batch({"records": [record_count]})
