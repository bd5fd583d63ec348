"""Batch and streaming readers for tables exported by the source systems."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import Table
from rollbook.sources import csv_split
from rollbook.sources.arrivals import SOURCE_FILE, normalize_file_uri
from rollbook.sources.literals import empty_table
from rollbook.sources.scratch import materialize

# File extension for each format. ``csv-lines`` is an alias for ``csv``.
FILE_FORMATS = {"parquet": "parquet", "csv": "csv", "csv-lines": "csv"}

# Cap the micro-batch size when processing a backlog to limit the work lost on failure.
BATCH_BYTES = 256 * 2**30

# By default, Spark silently skips files over a week older than the newest, such as those restored from an archive.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

# The fixed schema of Spark's binaryFile source, which opens a file only if the content column is selected.
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class ExportStream:
    """A table's file stream. ``arrivals`` has a ``SOURCE_FILE`` column; ``read`` returns a micro-batch's data."""

    arrivals: DataFrame
    read: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Exports:
    """Reader for tables at ``<folder>/<name>.parquet`` or ``<folder>/<name>.csv``, each a file or a directory."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown file format {self.file_format!r}; choose from {', '.join(FILE_FORMATS)}"
            )

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.{FILE_FORMATS[self.file_format]}"

    def read(self, table: Table) -> DataFrame:
        if self.file_format == "parquet":
            return self.spark.read.schema(table.schema).parquet(self.path(table))
        return csv_split.read_strictly(self.spark, self.path(table), table)

    def count(self, table: Table) -> int | None:
        """Count source rows independently of ``read``. Return None if a CSV file has an unclosed quote."""
        if self.file_format == "parquet":
            return self.spark.read.parquet(self.path(table)).count()
        counts_df = csv_split.count_records(self.spark, self.path(table))
        total, has_open_quote = counts_df.selectExpr(
            "sum(source_records)", "bool_or(source_records IS NULL)"
        ).first()
        return None if has_open_quote else total or 0

    def files(self, table: Table) -> list[str]:
        """Return the sorted URIs of the table's files."""
        return sorted(
            self.spark.read.load(
                self.path(table), "binaryFile", recursiveFileLookup=True
            ).inputFiles()
        )

    def fingerprint(self, tables: Iterable[Table]) -> int | None:
        """Hash the tables' file metadata to detect added, removed or rewritten files without opening them."""
        files_df = self.spark.read.load(
            [self.path(table) for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def stream(
        self, table: Table, *, files_per_batch: int | None = None
    ) -> ExportStream:
        """Return a stream of the table's existing and new files.

        For CSV, the stream only lists files. Each micro-batch is parsed as in ``read`` and fails on a malformed record.
        """
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        reader = self.spark.readStream.options(**limit, **_NO_FILE_AGE_LIMIT)
        ext = FILE_FORMATS[self.file_format]
        # A file stream rejects a single file path, but accepts a glob that matches either a file or a directory.
        pattern = f"{self.folder}/{{{table.name}.{ext}}}"
        source_file = normalize_file_uri("_metadata.file_path")
        if self.file_format == "parquet":
            records_df = reader.load(pattern, "parquet", table.schema)
            return ExportStream(
                records_df.select("*", source_file),
                lambda batch_df: batch_df.drop(SOURCE_FILE),
            )
        files_df = reader.load(pattern, "binaryFile", _FILE_LISTING_SCHEMA)
        return ExportStream(
            files_df.select("path", source_file), partial(_read_listed_csv, table)
        )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a directory of Parquet exports, in the given order."""
    return [Exports(spark, folder).read(table) for table in tables]


def _read_listed_csv(table: Table, files: DataFrame) -> DataFrame:
    """Parse a micro-batch's CSV files once. Collect only their paths, which the stream already holds in memory."""
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", file.path)
        for file in files.select("path").collect()
    ]
    if not paths:
        return empty_table(files.sparkSession, table.schema)
    return materialize(
        csv_split.read_strictly(files.sparkSession, paths, table), "csv-batch"
    )
