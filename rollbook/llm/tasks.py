"""Utilities for running Python on executors: library distribution, shared storage I/O and size-bounded batching."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

import rollbook
from rollbook.errors import RollbookError
from rollbook.sources.filesystem import Folder
from rollbook.sources.scratch import get_checkpoint_dir

_PAIRS_PER_BATCH = 1 << 17

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already shipped or submitted as an archive."""
    package_dir = Path(rollbook.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    name = f"library-{uuid4().hex}"
    folder = new_folder(spark, f"{get_checkpoint_dir(spark)}/{name}")
    with whole_file(folder, f"{name}.zip") as file:
        file.write(buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}.zip")
    _shipped_contexts.add(spark.sparkContext)


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    local_path = re.sub("^file:(//)?", "", uri)
    if "://" not in local_path:
        return LocalFileSystem(use_mmap=True), local_path
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def new_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory for tasks and return its full URI. Raise ``RollbookError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise RollbookError(f"{path} is not empty")
    fs, dir_path = locate(folder.uri())
    fs.create_dir(dir_path)
    return folder.uri()


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never commit partial output.

    On file systems where rename does not overwrite, such as HDFS, a file committed by an earlier attempt is kept.
    """
    fs, dir_path = locate(folder)
    temp_path = f"{dir_path}/_{uuid4().hex}.pending"
    final_path = f"{dir_path}/{name}"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            yield file
        try:
            fs.move(temp_path, final_path)
        except OSError:
            if not fs.get_file_info(final_path).is_file:
                raise
    finally:
        if fs.get_file_info(temp_path).is_file:
            fs.delete_file(temp_path)


def split_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into contiguous ranges, each costing at most ``max_cost`` excluding its last element."""
    batch_ids = (np.cumsum(costs, dtype=np.int64) - costs) // max_cost
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(costs)]
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about ``size`` bytes of ``column`` each. The column must have no nulls."""
    for batch in batches:
        for start, stop in split_by_cost(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[start:stop]


def iter_range_pairs(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index i with the ``lengths[i]`` indices starting at ``starts[i]``, yielding size-bounded batches."""
    for batch_start, batch_stop in split_by_cost(lengths, _PAIRS_PER_BATCH):
        counts = lengths[batch_start:batch_stop]
        offsets = starts[batch_start:batch_stop] - (np.cumsum(counts) - counts)
        yield np.repeat(np.arange(batch_start, batch_stop), counts), np.repeat(
            offsets, counts
        ) + np.arange(counts.sum())
