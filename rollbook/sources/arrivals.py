"""Track the files that each of a store's streams has processed.

The file list is published together with the target tables. This list, rather than Spark's checkpoint, prevents
duplicate ingestion after a restart, after checkpoint loss, or after a batch load has read the same file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.sources.literals import literal_table
from rollbook.sources.store import Draft, Release

SOURCE_FILE = "source_file"


def normalize_file_uri(column: str) -> Column:
    """Return the normalized file URI, aliased as ``SOURCE_FILE``. Spark emits both ``file:/a`` and ``file:///a``."""
    return F.replace(F.col(column), F.lit(":///"), F.lit(":/")).alias(SOURCE_FILE)


@dataclass(frozen=True)
class ProcessedFileTracker:
    stream: str

    @property
    def table(self) -> str:
        return f"{self.stream}_files"

    def checkpoint(self, release: Release) -> str:
        return f"{release.store.location}/streams/{self.stream}-{release.state.get(self.table, 0)}"

    def restart(self, draft: Draft, processed_files: Sequence[str] = ()) -> None:
        """Reset the stream after its tables are rebuilt from ``processed_files``, so it reprocesses all other files."""
        draft.state[self.table] = draft.number
        draft.drop(self.table)
        if processed_files:
            files_df = literal_table(
                draft.spark, ({"path": path} for path in processed_files), "path string"
            )
            draft.replace(self.table, files_df.select(normalize_file_uri("path")))


# Trackers for the streams that write to the warehouse fact table.
ENROLLMENT_FILE_TRACKER = ProcessedFileTracker("fact_append")
CHANGE_FILE_TRACKER = ProcessedFileTracker("warehouse_sync")
