"""Helpers that run streaming queries and re-raise Tidemark errors with their original types."""

from __future__ import annotations

import os
import re
import threading
import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark import errors
from tidemark.session import temporary_settings

MAX_START_ATTEMPTS = 3

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LIBRARY_ERROR_PATTERN = re.compile(
    rf"^{re.escape(errors.__name__)}\.(\w+): (.*)$", re.MULTILINE
)
_WORKER_TIMEOUT_MESSAGE = "Python worker failed to connect back"

_query_start_semaphore = threading.BoundedSemaphore((os.cpu_count() or 1) + 1)


@contextmanager
def own_errors() -> Iterator[None]:
    """Restore the type of Tidemark errors from sources and sinks, which Spark reports as text."""
    try:
        yield
    except PySparkException as exc:
        if match := _LIBRARY_ERROR_PATTERN.search(str(exc)):
            raise getattr(errors, match[1])(match[2]) from exc
        raise


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query and wait until its sources have initialized or failed.

    Each source launches a Python worker, which Spark gives only a few seconds to connect back.
    Concurrent starts are therefore limited, and a query that hits this timeout is retried.
    """
    for _ in range(MAX_START_ATTEMPTS):
        with _query_start_semaphore:
            query = writer.start()
            while query.isActive and query.status["message"].startswith("Initializing"):
                time.sleep(0.02)
        if _WORKER_TIMEOUT_MESSAGE not in str(query.exception()):
            break
    return query


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a started query and stop it on exit, even if an exception is raised."""
    try:
        with own_errors():
            yield query
    finally:
        query.stop()


def catch_up(writer: DataStreamWriter) -> None:
    """Process batches until a trigger finds no new data, then stop.

    Spark's `availableNow` trigger is no substitute: on a Python source it runs a single batch.
    """
    with running(start(writer)) as query:
        query.processAllAvailable()


def run_once(writer: DataStreamWriter) -> None:
    """Run a single trigger, which processes at most one offset range."""
    with running(start(writer.trigger(once=True))) as query:
        query.awaitTermination()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager for starting stateful queries whose state may exceed the heap.

    State is stored in RocksDB unless the session configures a provider, and uses the session's
    shuffle partition count. Both settings are fixed for the lifetime of the checkpoint.
    """
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    return temporary_settings(spark, settings)
