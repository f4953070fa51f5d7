"""Spark session defaults, library configuration, partition sizing and concurrent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

HOT_KEY_ROWS_CONF = "spark.shelfrank.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.shelfrank.broadcastBytes"

DEFAULT_FIT_PARTITIONS = 8

_DEFAULT_HOT_KEY_ROWS = 100_000
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the defaults the jobs are tuned for; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table or model is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession, requested: float = math.inf) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution would coalesce its partitions by size. This returns ``requested``,
    capped at the session's shuffle partitions, but always at least one partition per core.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(core_count(spark), math.ceil(min(configured, requested)))


def get_fit_partitions(
    total_work: int, min_per_partition: int, max_per_partition: int
) -> int:
    """Return a small partition count for a model fit, within the per-partition work bounds.

    Iterative fits launch every task hundreds of times, so tiny partitions cost more than they
    save, while oversized ones do not fit in memory. The count affects the fitted model, so it
    depends only on the data and is the same on every cluster.
    """
    return max(
        1,
        math.ceil(total_work / max_per_partition),
        min(DEFAULT_FIT_PARTITIONS, math.ceil(total_work / min_per_partition)),
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    inputs: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order.

    If one fails or is cancelled, any that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrapping per call gives each action its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), x) for x in inputs
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run several zero-argument actions with :func:`run_concurrently`."""
    return run_concurrently(spark, lambda action: action(), actions)
