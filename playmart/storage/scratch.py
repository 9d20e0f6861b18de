"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

They are files that every executor can read, so losing an executor loses none of them. Each run
works in a subfolder of its own, which goes away when the application ends.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.storage.folders import NO_SUCCESS_MARKER, Folder, OwnedFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Defaults to the temp folder in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current run's scratch folder."""
    return f"{_block_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back in ``into`` or their own session.

    This truncates the lineage and gives the planner the actual size for choosing a join strategy.
    """
    location = scratch_location(rows.sparkSession, "rows")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(location)
    return (
        (into or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(escape_glob(location))
    )


class IterationCheckpointer:
    """Checkpoint the results of an iterative job, retaining only the ``kept`` most recent."""

    def __init__(self, spark: SparkSession, kept: int = 1):
        self._parent = Folder.at(spark, scratch_location(spark, "loop"))
        self._kept = kept
        self._folders: list[OwnedFolder] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the oldest checkpoint if over the retention limit."""
        self._folders.append(self._parent.new_subfolder("step"))
        with _use_scratch_folder(self._folders[-1]):
            materialized_df = materialize(rows)
        if len(self._folders) > self._kept:
            self._folders.pop(0).remove()
        return materialized_df

    def undo(self) -> None:
        """Delete the latest checkpoint."""
        self._folders.pop().remove()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the ``with`` block's scratch files on exit, so streams do not accumulate them."""
    folder = Folder.at(spark, _run_folder(spark)).new_subfolder("block")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


@contextmanager
def _use_scratch_folder(folder: Folder) -> Iterator[None]:
    token = _block_folder.set(str(folder))
    try:
        yield
    finally:
        _block_folder.reset(token)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if unset, so iterative MLlib algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_run_folder(spark)}/checkpoints")


def _run_folder(spark: SparkSession) -> str:
    shared_root = shared_folder(spark)
    with _run_folders_lock:
        if shared_root not in _run_folders:
            folder = Folder.at(spark, shared_root).new_subfolder("playmart")
            folder.remove_at_exit()
            _run_folders[shared_root] = str(folder)
    return _run_folders[shared_root]
