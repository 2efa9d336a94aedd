"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative graph algorithms must truncate their lineage. Every step is written as Parquet under
``spark.checkpoint.dir``, so it survives the loss of any executor. A written table also has
accurate size statistics for Spark's broadcast decisions, and supports column pruning.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lookthrough.session import is_local
from lookthrough.sources.files import Folder

MEASURES_WAIT_SECONDS = 30

_scratch_roots: dict[tuple[str, str], str] = {}
_written_paths: set[str] = set()
_scope: ContextVar[list[StoredTable] | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class StoredTable:
    """A materialized table and the metrics collected while writing it."""

    frame: DataFrame
    path: str
    rows: int
    measures: dict[str, Any] = field(default_factory=dict)

    def discard(self) -> None:
        """Delete the table's files if this application wrote them as scratch data."""
        if self.path in _written_paths:
            _written_paths.remove(self.path)
            Folder(self.frame.sparkSession, self.path).remove()


class TableAccumulator:
    """Tables accumulated across iterations, read in one scan using the first table's schema."""

    def __init__(self, *parts: StoredTable):
        self.parts = list(parts)

    def add(self, part: StoredTable) -> StoredTable:
        self.parts.append(part)
        return part

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    def read(self) -> DataFrame:
        first = self.parts[0].frame
        return first.sparkSession.read.schema(first.schema).parquet(
            *(p.path for p in self.parts)
        )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = (
            Folder(spark, checkpoint_dir).temporary_child("lookthrough").path
        )
    return f"{_scratch_roots[cache_key]}/{label}-{uuid.uuid4().hex}"


def store(frame: DataFrame, label: str = "step", **measures: str) -> StoredTable:
    """Write ``frame`` to scratch. ``measures`` are SQL aggregates computed in the same pass."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    observation = Observation()
    writer = frame.observe(observation, *_build_metric_columns(measures)).write.option(
        "compression", "zstd"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    _written_paths.add(path)
    if _has_observed_metrics(observation):
        metrics = observation.get
        stored_frame = spark.read.schema(frame.schema).parquet(path)
        table = StoredTable(stored_frame, path, metrics.pop("n"), metrics)
    else:
        table = reopen(frame, path, **measures)
    if (scope := _scope.get()) is not None:
        scope.append(table)
    return table


def reopen(frame: DataFrame, path: str, **measures: str) -> StoredTable:
    """Load the copy of ``frame`` already written to ``path`` and recompute its metrics."""
    stored_frame = frame.sparkSession.read.schema(frame.schema).parquet(path)
    metrics = stored_frame.agg(*_build_metric_columns(measures)).first().asDict()
    return StoredTable(stored_frame, path, metrics.pop("n"), metrics)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that it can be reused without recomputation."""
    return store(frame).frame


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """Delete the tables stored inside the block on exit, rather than when the application ends.

    DataFrames built on them must not be used after the block.
    """
    tables: list[StoredTable] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in the block as soon as that query ends.

    Later steps read only the stored tables. The shuffle files would otherwise stay on the
    executors' disks until garbage collection triggers their cleanup.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _has_observed_metrics(observation: Observation) -> bool:
    """Wait for the observed metrics and return whether they arrived before the timeout.

    Metrics are delivered as a listener event, which Spark drops if its queue is full.
    """
    deadline = time.monotonic() + MEASURES_WAIT_SECONDS
    future = observation._jo.future()
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False


def _build_metric_columns(measures: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"n": "count(1)", **measures}.items()
    ]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()
