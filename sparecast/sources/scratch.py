"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparecast.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparecast-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the shared root."""
    return Location(
        spark, f"{get_shared_root(spark)}/sparecast-{purpose}/{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet, partitioned on ``by``, and read it back to avoid recomputing it.

    A Parquet table in the shared folder survives executor loss, allows column pruning, and gives the
    planner accurate size statistics, so it is broadcast only if it really is small. The table is
    removed when the application exits.
    """
    folder = new_scratch_folder(frame.sparkSession, "scratch")
    materialized_df = _store(frame, folder, by)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and remove it when the block exits. Use for repeated steps in long-running jobs."""
    folder = new_scratch_folder(frame.sparkSession, "scratch")
    try:
        yield _store(frame, folder)
    finally:
        folder.remove()


class RollingCheckpoint:
    """Materializes the state of an iterative computation, removing each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        folder = new_scratch_folder(frame.sparkSession, "scratch")
        materialized_df = _store(frame, folder)
        folder.remove_at_exit()
        self.close()
        self._folder = folder
        return materialized_df

    def close(self) -> None:
        """Remove the latest checkpoint now rather than when the application exits."""
        if self._folder:
            self._folder.remove()
        self._folder = None


def _store(frame: DataFrame, folder: Location, by: Sequence[str] = ()) -> DataFrame:
    frame.write.partitionBy(*by).parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
