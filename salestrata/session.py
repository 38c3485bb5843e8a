"""Helpers for building a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuned for runs of dozens of short jobs that share the codegen cache.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this cap, every read of the orders launches one file listing task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(app_name: str = "salestrata") -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to ``spark-submit``.

    The library works in any session: it needs no extension, time zone or ANSI setting.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, so that small jobs can use idle task slots."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
