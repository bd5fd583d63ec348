"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df, to_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row_key",
    "original",
    "origin",
    "words",
    "lines",
    "kept",
    "host",
    "leaf",
    "tokens",
    "_salt",
    "a.b c",
)


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: object, num_words: int, words_per_line: int = 12) -> str:
    """Generate seeded random lowercase text with almost no repeated words."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices("bcdfghjklnprstvzaeiou", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents covering nulls in every column, empty and very long text, a duplicate row and an ID collision."""
    return [
        Document(-9, None),
        Document(9001, ""),
        Document(9002, " \t\r\n\x0b\x0c \n"),
        Document(
            9003,
            "Ünï\u00a0CÖDE 😀 İß 日本語\u2003x\r\n\r\nÜnï\u00a0CÖDE 😀",
            None,
            None,
        ),
        Document(9004, generate_text("long", 30_000, 10_000)),
        Document(9005, "x" * 50_000),
        *[Document(9006, generate_text("twice", 60))] * 2,
        Document(9007, generate_text("one", 60)),
        Document(9007, generate_text("other", 60), None),
        Document(None, generate_text("nameless", 60), source=None),
        Document(None, None, None, None),
        Document(2**62, generate_text("one", 60)),
    ]


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns)),
    )


def documents(
    spark: SparkSession, rows: Iterable[Document], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test for name collisions."""
    return with_colliding_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3), *extra_columns
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spark_hash(data: bytes, seed: int = 42) -> int:
    """Return the XXH64 hash as a signed integer, matching Spark's xxhash64."""
    return int.from_bytes(xxhash.xxh64_digest(data, seed % 2**64), signed=True)


def sort_in_corpus_order(rows: Iterable[Document]) -> list[Document]:
    def sort_key(row: Document) -> tuple:
        return (
            row.doc_id is None,
            row.doc_id,
            42 if row.text is None else spark_hash(row.text.encode()),
        )

    return sorted(rows, key=sort_key)


def read_sample_rows(input_dir: Path, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(input_dir / f"{table}.parquet", columns=list(columns))
    )


def read_sample_documents(input_dir: Path) -> list[Document]:
    return [
        Document(*row)
        for row in read_sample_rows(input_dir, "documents", *Document._fields)
    ]


def write_table(output_dir: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    pq.write_table(
        make_arrow_table(StructType.fromDDL(schema), rows),
        output_dir / f"{name}.parquet",
    )
    return str(output_dir)


def run_duckdb_query(input_dir: Path | str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))
