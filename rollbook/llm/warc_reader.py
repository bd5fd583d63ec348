"""Read WARC archives and assemble their records into one nested row per capture.

The records of a capture can appear in any order and in different files, so they are joined on the identifiers in
``WARC-Concurrent-To``. Python only parses record boundaries and header fields, in constant memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BufferedReader
from itertools import chain, count, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.tasks import locate, ship_library
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("position", pa.int64()),
        ("headers", _HEADERS_TYPE),
        ("http_head", pa.string()),
        ("fields", _HEADERS_TYPE),
        ("payload", pa.binary()),
    ]
)
_BATCH_BYTES = 8 << 20
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")

_IS_RESPONSE_LIKE = "record_type IN ('response', 'revisit', 'resource')"
_IS_REQUEST_OR_METADATA = "record_type IN ('request', 'metadata')"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record. One task reads each file.

    ``headers`` holds all WARC header fields keyed by lowercase name; the common ones are also exposed as columns.
    An HTTP content block is split into ``http_head`` and ``payload``, and a ``warc-fields`` block is parsed into
    ``fields``. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the bytes actually read.
    A truncated or malformed file fails the job. The result is empty if there are no files.
    """
    ship_library(spark)
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    records = files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.selectExpr(
        "coalesce(headers['warc-record-id'], concat(file, '#', position)) AS record_id",
        "lower(headers['warc-type']) AS record_type",
        "headers['warc-target-uri'] AS target_uri",
        "regexp_extract_all(coalesce(headers['warc-concurrent-to'], ''), '<[^>]*>', 0) AS concurrent_to",
        "headers['warc-refers-to'] AS refers_to",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "*",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with its ``capture_id`` and its ``response``, ``request`` and ``metadata`` structs.

    The response may also be a revisit or resource record. A request or metadata record is linked to it if either
    references the other in ``WARC-Concurrent-To``; metadata can also be linked through the request. ``requests``
    holds all requests and ``request`` the one with the smallest id. Orphaned records are kept as a capture with a
    null response. Other record types, such as ``warcinfo``, are excluded. Records are not deduplicated.

    The structs contain all columns of ``records``, which is materialized once. Drop ``payload`` if it is not needed.
    """
    materialized = materialize(records, "warc-records").select(
        "record_id",
        "record_type",
        "concurrent_to",
        F.struct(*records.columns).alias("record"),
    )
    response_records = materialized.where(_IS_RESPONSE_LIKE)
    related_records = materialized.where(_IS_REQUEST_OR_METADATA)
    references = related_records.selectExpr(
        "record_id", "record_type", "explode(concurrent_to) AS named"
    )

    links_from_response = response_records.selectExpr(
        "record_id AS capture_id", "explode(concurrent_to) AS record_id"
    )
    links_to_response = join_lookups(
        references,
        Lookup(response_records.selectExpr("record_id AS named"), "named", "left_semi"),
    )
    direct_links = materialize(
        links_from_response.union(links_to_response.select("named", "record_id")),
        "capture-links",
    )
    indirect_links = join_lookups(
        references.where("record_type = 'metadata'"),
        Lookup(direct_links.toDF("capture_id", "named"), "named"),
    )
    links = direct_links.union(
        indirect_links.select("capture_id", "record_id")
    ).distinct()

    capture_id = F.expr(
        "coalesce(capture_id, get(concurrent_to, 0), record_id) AS capture_id"
    )
    related_by_capture = (
        join_lookups(related_records, Lookup(links, "record_id", "left"))
        .groupBy(capture_id)
        .agg(
            F.expr(f"{_collect_records_expr('request')} AS requests"),
            F.expr(f"{_collect_records_expr('metadata')} AS metadata"),
        )
    )
    responses = response_records.selectExpr(
        "record_id AS capture_id", "record AS response"
    )
    return responses.join(related_by_capture, "capture_id", "full").selectExpr(
        *("capture_id", "response", "get(requests, 0) AS request"),
        *(f"coalesce({name}, array()) AS {name}" for name in ("requests", "metadata")),
    )


def _collect_records_expr(record_type: str) -> str:
    id_comparator = (
        "(a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id)"
    )
    return f"array_sort(collect_list(record) FILTER (WHERE record_type = '{record_type}'), {id_comparator})"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = locate(uri)
        with BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
            for position in count():
                raw_header, headers, block = _read_next_record(
                    stream, f"record {position} of {uri}"
                )
                if not raw_header:
                    break
                records.append(
                    {
                        "file": uri,
                        "position": position,
                        "headers": headers,
                        **_parse_content_block(headers, block),
                    }
                )
                buffered_bytes += len(raw_header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_next_record(
    stream: BufferedReader, location: str
) -> tuple[bytes, dict[str, str], bytes]:
    """Return the next record's raw header, parsed headers and content block. All three are empty at EOF."""
    version = next(filter(bytes.strip, stream), None)
    if version is None:
        return b"", {}, b""
    if not version.startswith(b"WARC/"):
        raise ValueError(f"{location} does not start with a WARC version")
    raw_header = b"".join(takewhile(bytes.strip, stream))
    headers = _parse_headers(raw_header)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"{location} has no valid length")
    block = stream.read(int(headers["content-length"]))
    if len(block) < int(headers["content-length"]):
        raise ValueError(f"{location} is cut off")
    return raw_header, headers, block


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", raw_header.decode(errors="replace")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _parse_content_block(headers: dict[str, str], block: bytes) -> dict[str, object]:
    media_type = headers.get("content-type", "").lower()
    if media_type.startswith("application/http"):
        http_head, *body = _EMPTY_LINE.split(block, maxsplit=1)
        return {
            "http_head": http_head.decode(errors="replace"),
            "payload": b"".join(body),
        }
    if media_type.startswith("application/warc-fields"):
        return {"fields": _parse_headers(block), "payload": block}
    return {"payload": block}
