"""Predefined corpus jobs over a folder of Parquet tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each job applies one operator to a whole table. Output files go to a new folder in the shared checkpoint directory.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import RUN_TIME
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.line_dedup import deduplicate_lines
from rollbook.llm.mixing import MixtureLevel, MixtureConfig, sample_mixture
from rollbook.llm.quality import evaluate_quality
from rollbook.llm.secret_scan import BASE_PATTERNS, ENTROPY, find_secrets
from rollbook.llm.sharding import ShardTable, assign_shards
from rollbook.llm.simhash import find_near_duplicate_groups
from rollbook.llm.token_files import read_token_files, write_token_files
from rollbook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from rollbook.llm.warc_reader import assemble_captures, read_records
from rollbook.llm.warc_writer import PAGE_ID_FIELD, write_archives
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize, scratch_path

SHARDS = tuple(f"shard-{index:03d}" for index in range(256))

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

TOKENIZER = "byte_bpe_50k.json"

# Documents have no domain column, so the domain is derived from the source. Unlisted sources count as open web.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}

SINGLE_EPOCH_MIX = MixtureConfig(
    levels=(
        MixtureLevel(
            "source", {"books": 0.25, "news": 0.2}, otherwise=0.55, groups=DOMAINS
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, otherwise=0.02
        ),
        MixtureLevel("source"),
    ),
    share=0.7,
    seed=20270104,
)
REPEATING_MIX = replace(SINGLE_EPOCH_MIX, share=1.0, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicate lines removed, along with the removed line numbers."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned slot and shard."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), ShardTable.fill(SHARDS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the deciding rule or path template.

    Labels are keyed by document. Pages are joined to them using the last number in the URL path as the ``doc_id``.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS is_bad"
    )
    labelled_pages = join_lookups(
        pages.withColumn("doc_id", doc_id), Lookup(labels, "doc_id")
    )
    return classify_urls(pages, labelled_pages, URL_RULES).drop("url")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def export_tokens(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return each stored document's offset, token count and CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or scratch_path(documents.sparkSession, "tokens")
    write_token_files(documents, path, tokenizer_file(tokenizer_dir))
    stored_tokens = read_token_files(documents.sparkSession, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, word for word or with other parameters, and which."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights at its original token count, sampling underrepresented documents twice."""
    return sample_mixture(read_table(spark, data_dir, "documents"), REPEATING_MIX)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the base rules and the source failure rate check."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's payload size, digest and record metadata."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, RUN_TIME)
    captures = assemble_captures(read_records(spark, path).drop("payload", "headers"))
    flattened_captures = captures.selectExpr(
        f"bigint(get(metadata, 0).fields['{PAGE_ID_FIELD}']) AS page_id",
        "request.target_uri",
        "coalesce(response.refers_to, capture_id) AS holder",
        *(
            f"response.{name}"
            for name in ("record_type", "payload_bytes", "payload_digest")
        ),
    )
    pages = materialize(flattened_captures, "captures")
    responses = pages.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS holder_page", "payload_bytes", "payload_digest"
    )
    return join_lookups(
        pages.drop("payload_bytes", "payload_digest"),
        Lookup(responses, "holder", "left"),
    ).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        *("if(record_type = 'revisit', holder_page, NULL) AS refers_to", "target_uri"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets in each document: counts by kind, a digest of the base pattern spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        formatted_spans = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%s:%s", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(formatted_spans, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in BASE_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(ENTROPY),
    )
