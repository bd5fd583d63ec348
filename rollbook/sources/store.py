"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot be updated or overwritten while it is being read. A job therefore writes new directories under
``data/`` and commits by adding a numbered manifest under ``releases/`` that lists every table's directories.
Readers use the highest-numbered manifest, so uncommitted writes are never visible. Directories are never
overwritten or deleted. Only one writer should run at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.errors import ConstraintViolation, MissingTable, PublishConflict
from rollbook.sources.filesystem import Folder
from rollbook.sources.literals import empty_table
from rollbook.sources.scratch import scratch_path, write_with_metrics

log = logging.getLogger(__name__)


class Part(NamedTuple):
    """The output of a single write and the number of the release that added it."""

    folder: str
    rows: int
    release: int


class StoredTable(NamedTuple):
    schema: StructType
    parts: tuple[Part, ...] = ()


class Store:
    """A versioned set of tables stored at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._releases = Folder(spark, f"{location}/releases")
        self._drafts = Folder(spark, f"{location}/drafts")
        self._last_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the shared checkpoint directory."""
        return cls(spark, scratch_path(spark, label))

    def release_numbers(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json")) for name in self._releases.names(".json")
        )

    def release(self, number: int) -> Release:
        """Return the snapshot of the tables as of release ``number``."""
        return Release.from_json(self, self._releases.read_text(_release_file(number)))

    def latest(self) -> Release:
        """Return the latest release, or the empty release 0 if nothing has been published."""
        # Streams publish many releases, so list the directory once and then only probe for the next number.
        number = self._last_seen or max(self.release_numbers(), default=0)
        while self._releases.has(_release_file(number + 1)):
            number += 1
        self._last_seen = number
        return self.release(number) if number else Release(self)

    def draft(self) -> Draft:
        """Start a draft of the next release."""
        latest = self.latest()
        return Draft(
            self, latest.number + 1, latest.tables, latest.state, latest.exports
        )

    def saved_draft(self, label: str) -> Draft | None:
        """Return the draft saved under ``label``, or None if it is missing or a release has been published since."""
        filename = _draft_file(self.latest().number + 1, label)
        return (
            Draft.from_json(self, self._drafts.read_text(filename))
            if self._drafts.has(filename)
            else None
        )

    def publish_table(
        self, name: str, rows: DataFrame, *, required: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a single table in a new release and return the published table."""
        draft = self.draft()
        draft.replace(name, rows, required=required)
        return draft.publish().read(name)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List data directories not referenced by the last ``keep`` releases or by a resumable draft.

        Call this only while no job is writing.
        """
        if keep < 1:
            raise ValueError("the latest release is always kept")
        retained = [self.release(number) for number in self.release_numbers()[-keep:]]
        saved_drafts = [
            Draft.from_json(self, self._drafts.read_text(name))
            for name in self._drafts.names(".json")
        ]
        resumable = [
            draft
            for draft in saved_drafts
            if not retained or draft.number > retained[-1].number
        ]
        referenced = {
            folder
            for release in (*retained, *resumable)
            for folder in release.folders()
        }
        folder_names = Folder(self.spark, self.data_path("")).names()
        return [self.data_path(name) for name in sorted(set(folder_names) - referenced)]

    def data_path(self, folder: str) -> str:
        """Resolve a bare directory name under ``data/``. Full paths of external parts are returned unchanged."""
        return folder if "/" in folder else f"{self.location}/data/{folder}"

    def _publish(self, release: Release) -> None:
        if not self._releases.create_text(
            _release_file(release.number), release.to_json()
        ):
            raise PublishConflict(
                f"release {release.number} of {self.location} was published by another job"
            )

    def _save(self, draft: Draft, label: str) -> None:
        self._drafts.create_text(_draft_file(draft.number, label), draft.to_json())


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of a store's tables.

    ``state`` holds the associated counters and stream offsets. ``exports`` maps names to directories of files in
    other formats.
    """

    store: Store
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, store: Store, text: str) -> Self:
        manifest = json.loads(text)
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(Part(*part) for part in table["parts"]),
            )
            for name, table in manifest["tables"].items()
        }
        return cls(
            store, manifest["number"], tables, manifest["state"], manifest["exports"]
        )

    def to_json(self) -> str:
        tables = {
            name: {"schema": schema.jsonValue(), "parts": parts}
            for name, (schema, parts) in self.tables.items()
        }
        return json.dumps(
            {
                "number": self.number,
                "tables": tables,
                "state": self.state,
                "exports": self.exports,
            }
        )

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def parts(self, name: str) -> tuple[Part, ...]:
        return self.tables[name].parts if name in self else ()

    def folders(self) -> list[str]:
        return [
            *(part.folder for table in self.tables.values() for part in table.parts),
            *self.exports.values(),
        ]

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return sum(part.rows for part in self.parts(name))

    def read(self, name: str, *, skip_parts: int = 0) -> DataFrame:
        if name not in self:
            raise MissingTable(f"{self.store.location} has no table {name}")
        schema, parts = self.tables[name]
        paths = [self.store.data_path(part.folder) for part in parts[skip_parts:]]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def has_added(self, name: str) -> bool:
        """Return whether this release wrote any rows to the table."""
        return any(part.release == self.number for part in self.parts(name))

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows that this release wrote to the table."""
        return self.read(
            name,
            skip_parts=sum(part.release < self.number for part in self.parts(name)),
        )


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until ``publish``.

    Different tables may be written from different threads.
    """

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(schema))

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table without copying them. The files must not change afterwards."""
        row_count = self.spark.read.schema(schema).parquet(path).count()
        self.tables[name] = StoredTable(
            schema, (Part(Folder(self.spark, path).uri(), row_count, self.number),)
        )

    def drop(self, name: str) -> None:
        """Drop a table from the release if it exists."""
        self.tables.pop(name, None)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        required: Sequence[str] = (),
        keep_parts: int = 0,
    ) -> int:
        """Replace all but the table's first ``keep_parts`` parts with ``rows`` and return the number of rows written.

        Parquet cannot enforce NOT NULL, so the ``required`` columns are checked during the write.
        """
        folder = self.new_folder(name)
        non_null_metrics = {f"filled_{column}": F.count(column) for column in required}
        counts = write_with_metrics(
            rows, self.store.data_path(folder), total=F.count("*"), **non_null_metrics
        )
        row_count = counts["total"]
        if columns_with_nulls := [
            column for column in required if counts[f"filled_{column}"] < row_count
        ]:
            raise ConstraintViolation(
                f"{name} has nulls in {', '.join(columns_with_nulls)}"
            )
        new_parts = (Part(folder, row_count, self.number),) if row_count else ()
        self.tables[name] = StoredTable(
            rows.schema, self.parts(name)[:keep_parts] + new_parts
        )
        log.debug("%s: wrote %d rows", name, row_count)
        return row_count

    def append(
        self, name: str, rows: DataFrame, *, required: Sequence[str] = ()
    ) -> int:
        """Append ``rows`` to a table, creating it if needed, and return the number of rows written."""
        return self.replace(
            name, rows, required=required, keep_parts=len(self.parts(name))
        )

    def new_folder(self, name: str) -> str:
        """Generate a directory name that is unique across attempts at this release."""
        return f"{name}-{self.number}-{uuid4().hex[:12]}"

    def save(self, label: str) -> None:
        """Save the draft without publishing it, so a retry can resume it with ``saved_draft``."""
        self.store._save(self, label)

    def publish(self) -> Release:
        """Atomically commit the draft, making all of its changes visible to readers."""
        release = Release(
            self.store,
            self.number,
            dict(self.tables),
            dict(self.state),
            dict(self.exports),
        )
        self.store._publish(release)
        log.info("published release %d of %s", self.number, self.store.location)
        return release


def _release_file(number: int) -> str:
    return f"{number:010d}.json"


def _draft_file(number: int, label: str) -> str:
    return f"{number:010d}-{sha256(label.encode()).hexdigest()}.json"
