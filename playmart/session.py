"""Spark session setup and parallelism helpers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. Joins rely on adaptive query execution to handle skewed
# keys. Song directories are nested by letter, which gives too few paths per level to trigger
# parallel file listing on the executors at the default threshold.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "16",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, ``spark-submit`` determines it.
    """
    builder = SparkSession.builder.appName("playmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine or with a shared mount. Otherwise, use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    package_parent = str(Path(__file__).resolve().parents[1])
    if package_parent not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, package_parent])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession, num_rows: int, fewest_per_task: int, most_per_task: int
) -> int:
    """Choose a task count for ``num_rows``: up to one per core, or more if tasks get too large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 2 + num_rows // fewest_per_task
    )
    return max(parallelism, num_rows // most_per_task)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a few items, one thread each, so small jobs use idle executors.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
