"""Spark session setup and parallelism helpers for the jobs. The library itself works with any session."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let tables already partitioned by part join on part and month without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Recording a Python call site for every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("sparecast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that must not be coalesced despite small inputs."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def compute_task_count(
    n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Derive a task count from the row count alone, so that training is reproducible on any cluster.

    Above ``min_rows_per_task`` rows, task count and size grow at the same rate until tasks reach ``max_rows_per_task``.
    """
    return max(math.isqrt(n_rows // min_rows_per_task), n_rows // max_rows_per_task + 1)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each step gets its own copy of the caller's job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
