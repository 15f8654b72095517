"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tierhouse.storage.files import Folder
from tierhouse.storage.warehouse import WRITE_OPTIONS, Warehouse

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that lasts until its :func:`scratch_scope` or the application ends."""
    return (_scope.get() or Folder(spark, get_shared_folder(spark))).create_temporary(
        f"tierhouse-{label}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. Required for each load or micro-batch in a long-running session."""
    folder = Folder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.free_temporary(keep=0)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to truncate its lineage."""
    return _materialize_to_folder(
        rows, create_scratch_folder(rows.sparkSession, "rows"), {}, compression
    )[0]


def materialize_with_metrics(
    rows: DataFrame, compression: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _materialize_to_folder(
        rows, create_scratch_folder(rows.sparkSession, "rows"), aggregates, compression
    )


class Iterations:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the next is written."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, create_scratch_folder(spark, "iterations"))

    def store(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`, but DataFrames returned by earlier calls become unreadable."""
        result = _materialize_to_folder(
            rows, self._folder.create_temporary("state"), aggregates
        )
        self._folder.free_temporary(keep=1)
        return result


def _materialize_to_folder(
    rows: DataFrame,
    folder: str,
    aggregates: dict[str, Column],
    compression: str | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    path = f"{folder}/rows"
    observation = Observation()
    if aggregates:
        rows = rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    rows.write.options(**WRITE_OPTIONS).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if aggregates else {}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
