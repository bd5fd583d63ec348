"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.errors import RollbookError
from rollbook.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RollbookError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, under the active scratch scope if there is one."""
    return f"{_scope.get() or get_checkpoint_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. DataFrames that read them must not be used afterwards."""
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as temp_dir:
        token = _scope.set(temp_dir.path)
        try:
            yield
        finally:
            _scope.reset(token)


def write_with_metrics(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write ``rows`` to a new Parquet directory and return the ``metrics`` observed in the same pass."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    # The directory is never read before this call returns, so no _SUCCESS marker is needed.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return observation.get if metrics else {}


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to scratch storage and return the materialized DataFrame and the observed ``metrics``."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    metric_values = write_with_metrics(rows, path, **metrics)
    return spark.read.schema(rows.schema).parquet(path), metric_values


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return the materialized DataFrame."""
    return materialize_with_metrics(rows, label)[0]
