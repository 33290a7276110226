"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lanewatch.session import is_local
from lanewatch.sources.folders import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by this thread inside its innermost `temporary_scratch` block.
_temporary_folders: ContextVar[list[OwnedFolder]] = ContextVar("temporary_scratch")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new, empty folder under `spark.checkpoint.dir`."""
    folder = OwnedFolder(
        spark,
        f"{_get_checkpoint_dir(spark).rstrip('/')}/lanewatch-{purpose}-{uuid4().hex}",
    )
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. This invalidates DataFrames built on them."""
    created_folders: list[OwnedFolder] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage like `checkpoint()`. It also enables column pruning downstream and gives the
    planner the actual table size, which it checks before broadcasting.
    """
    return materialize_and_observe(rows)[0]


def materialize_and_observe(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return `materialize(rows)` and the values of whole-table `aggregates` observed during the write."""
    return IterationCheckpointer().write(rows, **aggregates)


class IterationCheckpointer:
    """Checkpoints each result of an iterative algorithm, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def write(self, rows: DataFrame, /, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_and_observe`, but invalidates the DataFrame returned by the previous call."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        observation = Observation()
        if aggregates:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        rows.write.mode("append").parquet(folder.path)
        self.discard()
        self._latest = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path), (
            observation.get if aggregates else {}
        )

    def discard(self) -> None:
        """Delete the latest checkpoint."""
        if self._latest:
            self._latest.remove()
            self._latest = None
