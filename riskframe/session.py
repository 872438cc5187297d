"""Spark session setup, the library's two tuning settings, and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_SLICE_KEY = "spark.riskframe.rowsPerSlice"
BROADCAST_THRESHOLD_KEY = "spark.riskframe.broadcastBytes"
MAX_CONCURRENT_JOBS = 10

# None of these settings affects query results.
RECOMMENDED_SETTINGS = {
    # Clean up checkpoints that no DataFrame references; a long hyperparameter search creates thousands.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for wide tables can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The feature job alone generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "riskframe") -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a skewed group or join key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE_KEY, str(2**16)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_KEY, str(32 * 2**20)))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilisation. Returns results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with :func:`map_concurrently`. Returns results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
