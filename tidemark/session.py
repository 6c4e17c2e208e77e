"""Helpers for SparkSession creation, temporary settings, caching and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16
SMALL_BYTES_PER_CORE = 16 << 20

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# The JSON readers require the first setting, and enable it with a warning if it is missing. Unlike
# Spark's default encoding, microsecond timestamps have Parquet statistics, so range filters can
# skip files.
RECOMMENDED_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark copies variants recursively, so deeply nested JSON overflows the default stack.
    "spark.driver.defaultJavaOptions": "-Xss4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tidemark")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_small(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is too small to keep every core busy."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes < num_cores * SMALL_BYTES_PER_CORE


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row processing.

    Larger DataFrames already have enough input partitions and are not shuffled.
    """
    if rows.isStreaming or not is_small(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job for each item concurrently to keep the cluster utilized.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
