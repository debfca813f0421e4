"""Intermediate results, written as Parquet under the cluster's ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts lineage. Unlike an RDD checkpoint it can
be read column by column, and it tells the planner its true size, so Spark broadcasts it only when
it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from routegraph.core.filesystem import ManagedFolder

_SCOPE: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routegraph-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application or the enclosing :func:`scratch_scope` exits."""
    return _create_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate results on exit. Long-running applications need this to reclaim storage."""
    folders: list[ManagedFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_FREE_SHUFFLES).lower() == "false"
    if was_disabled:
        spark.conf.set(_FREE_SHUFFLES, True)
    try:
        yield
    finally:
        # Only the block that enabled the setting resets it, so overlapping blocks cannot leave it enabled.
        if was_disabled:
            spark.conf.set(_FREE_SHUFFLES, False)


def _create_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder.create(spark, shared_folder(spark), purpose)
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return folder


@dataclass(frozen=True)
class StagedTable:
    """A materialized DataFrame, with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the staged files. Nothing derived from ``rows`` can be evaluated afterwards."""
        self.folder.remove()


def stage(rows: DataFrame, **metrics: Column) -> StagedTable:
    """Materialize ``rows``, evaluating the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    staged_df, folder = _write(
        rows.observe(observation, F.count("*").alias("_count"), *aggregates)
    )
    observed_metrics = dict(observation.get)
    return StagedTable(
        staged_df, observed_metrics.pop("_count"), observed_metrics, folder
    )


def stage_with_cleanup(
    func: Callable[..., DataFrame], *arguments: object
) -> StagedTable:
    """Stage the result of ``func`` and delete the intermediate results it created."""
    with scratch_scope():
        staged = stage(func(*arguments))
        _SCOPE.get().remove(staged.folder)
    if (outer_scope := _SCOPE.get()) is not None:
        outer_scope.append(staged.folder)
    return staged


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, so it can be reused without recomputation."""
    return _write(rows)[0]


def _write(rows: DataFrame) -> tuple[DataFrame, ManagedFolder]:
    folder = _create_folder(rows.sparkSession, "stage")
    rows.write.mode("append").option(_SUCCESS_MARKER, False).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path), folder
