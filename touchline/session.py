"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    # One team plays a large share of all matches, so force skew join optimization even when
    # it adds a shuffle of partial results to the next aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build runs hundreds of short stages. Reduce per-stage overhead by caching generated code
    # and disabling per-session class loaders and per-expression call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing this count explicitly to a shuffle stops AQE from coalescing partitions that only
    appear small, such as partitions of identical rows, which are highly compressible.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Estimate partitions for ``row_count``: at least one per core, up to the shuffle setting."""
    target_count = max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return min(target_count, get_shuffle_partitions(spark))


class ActionPool(ThreadPoolExecutor):
    """Thread pool whose Spark actions inherit the submitting thread's job group and tags."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args: Any, **kwargs: Any
    ) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small jobs don't leave executors idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ActionPool(spark) as pool:
        futures = {item: pool.submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
