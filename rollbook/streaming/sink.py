"""Exactly-once streaming writes to a store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.arrivals import SOURCE_FILE, ProcessedFileTracker
from rollbook.sources.exports import ExportStream
from rollbook.sources.literals import empty_table
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.store import Draft, Release, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreSink:
    """A sink that commits each micro-batch as one release, calling ``update`` to write the tables.

    The batch's source files are recorded in the same commit, which makes writes idempotent: files that Spark
    redelivers are skipped, and a batch that fails partway leaves no visible changes.
    """

    store: Store
    name: str
    update: Callable[[Draft, DataFrame], object]
    publish: Callable[[Draft], Release] = Draft.publish

    def start(
        self, stream: ExportStream, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint.

        Poll for files every ``interval``. If no interval is given, process the available files and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.arrivals.writeStream.foreachBatch(
            partial(self._write_batch, stream)
        ).trigger(**trigger)
        return writer.start(
            checkpointLocation=ProcessedFileTracker(self.name).checkpoint(
                self.store.latest()
            )
        )

    def catch_up(self, stream: ExportStream) -> Release:
        """Process all available files and return the latest release."""
        self.start(stream).awaitTermination()
        if ProcessedFileTracker(self.name).table not in self.store.latest():
            # No files have arrived yet. Write an empty initial batch so readers see empty tables, not missing ones.
            self._write_batch(
                stream, empty_table(self.store.spark, stream.arrivals.schema), -1
            )
        return self.store.latest()

    def _write_batch(
        self, stream: ExportStream, rows: DataFrame, batch_id: int
    ) -> None:
        draft = self.store.draft()
        processed_files = IncrementalTable(ProcessedFileTracker(self.name).table)
        is_initialized = processed_files.name in draft
        if is_initialized:
            rows = join_lookups(
                rows, Lookup(processed_files.read(draft), SOURCE_FILE, "left_anti")
            )
        if (
            not draft.append(processed_files.name, rows.select(SOURCE_FILE).distinct())
            and is_initialized
        ):
            log.info("%s: batch %d has nothing new", self.name, batch_id)
            return
        processed_files.compact(draft)
        with scratch_scope(self.store.spark):
            self.update(draft, stream.read(rows))
        self.publish(draft)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that a stream can update without a full rewrite per batch.

    ``fold`` reduces rows to one per key and must give the same result on partially reduced input. Each batch is
    appended as a separate part, and ``fold`` merges the parts on read. Size-tiered compaction keeps both the number
    of parts and the number of rewrites per row logarithmic.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame] = _identity

    def add(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Reduce ``rows`` with ``fold``, append the result, and return the appended rows."""
        draft.append(self.name, self.fold(rows))
        appended_df = draft.read_added(self.name)
        self.compact(draft)
        return appended_df

    def compact(self, draft: Draft) -> None:
        part_sizes = [part.rows for part in draft.parts(self.name)]
        keep_parts = len(part_sizes) - 1
        while keep_parts > 0 and part_sizes[keep_parts - 1] <= 2 * sum(
            part_sizes[keep_parts:]
        ):
            keep_parts -= 1
        if keep_parts < len(part_sizes) - 1:
            draft.replace(
                self.name,
                self.fold(draft.read(self.name, skip_parts=keep_parts)),
                keep_parts=keep_parts,
            )

    def read(self, release: Release) -> DataFrame:
        df = release.read(self.name)
        return self.fold(df) if len(release.parts(self.name)) > 1 else df
