"""A persistent log of per-batch streaming query progress."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, replace
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from tidemark.errors import TidemarkError
from tidemark.storage import Folder

REPORT_WAIT_SECONDS = 300

_OFFSET_SCHEMA = "struct<column: string, batch: bigint, end: string>"
_REPORT_SCHEMA = f"""
    name string,
    sources array<struct<startOffset: {_OFFSET_SCHEMA}, endOffset: {_OFFSET_SCHEMA}, numInputRows: bigint>>
"""


class ProgressLog(StreamingQueryListener):
    """Listener that persists each progress report of the watched queries as a JSON file.

    Spark itself retains only recent reports. Input row counts are available only for queries on a
    stream's `frame`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        self._suffix = f" logged to {self._folder.uri}"
        self._endings: dict[object, threading.Event] = {}

    def watch(self, writer: DataStreamWriter, name: str) -> DataStreamWriter:
        """Set the query name, adding the suffix that this listener matches on."""
        return writer.queryName(name + self._suffix)

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Log watched queries in this context. On exit, wait for termination and final reports."""
        self._spark.streams.addListener(self)
        try:
            yield
            if not all(
                event.wait(REPORT_WAIT_SECONDS)
                for event in list(self._endings.values())
            ):
                raise TidemarkError(
                    "a watched query has not ended, so its log may be incomplete"
                )
        finally:
            self._spark.streams.removeListener(self)

    def read(self) -> DataFrame:
        """Return `stream`, `offset_column`, `batch_no`, string offsets and `n_input` per batch."""
        progress_df = self._spark.read.schema(_REPORT_SCHEMA).json(self._folder.uri)
        batch_number = col("endOffset.batch")
        return (
            progress_df.select("name", inline("sources"))
            .filter(~batch_number.eqNullSafe(col("startOffset.batch")))
            .select(
                replace("name", lit(self._suffix)).alias("stream"),
                col("endOffset.column").alias("offset_column"),
                batch_number.alias("batch_no"),
                col("startOffset.end").alias("start_offset"),
                col("endOffset.end").alias("end_offset"),
                col("numInputRows").alias("n_input"),
            )
        )

    def onQueryStarted(self, event) -> None:
        if (event.name or "").endswith(self._suffix):
            self._endings[event.runId] = threading.Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # An idle trigger may also report progress, using the ID of the next batch.
        if progress.runId in self._endings and "addBatch" in progress.durationMs:
            self._folder.write_text(
                f"{progress.id}-{progress.batchId}.json", progress.json
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId in self._endings:
            self._endings[event.runId].set()
