"""Spark session configuration and helpers for task sizing and concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings tuned for these jobs. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tile sizes are already bounded, and checking an Arrow batch's size per row triples its cost.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Observed write metrics arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-user state is too large for the JVM heap, where the default provider stores it.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Below this row count, task startup overhead exceeds processing time.
MIN_ROWS_PER_TASK = 2_000


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets master and memory."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def task_count(
    spark: SparkSession,
    n_rows: float,
    max_per_task: int,
    min_per_task: int = MIN_ROWS_PER_TASK,
) -> int:
    """Return a task count that respects the per-task row limits and uses all cores if possible."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_per_task)
    )
    return max(1, parallelism, math.ceil(n_rows / max_per_task))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
