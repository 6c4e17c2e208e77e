"""The two Structured Streaming data sources.

`tidemark` emits a table's rows and works with any downstream streaming operator or sink.
`tidemark-ranges` emits only offsets, so Spark can trigger, checkpoint and replay batches whose rows
are written directly to a sink. Both write the same checkpoint entries. Neither accesses the table
directly; they send requests to the session's relay.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.errors import DataLossError
from tidemark.offsets.axes import get_axis_for_type
from tidemark.offsets.cursor import Cursor
from tidemark.offsets.ranges import Batch, Bounds, decode_offset, encode_offset
from tidemark.shipping import shipping_own_code
from tidemark.sources.arrow_files import open_file_system
from tidemark.sources.mailbox import Mailbox
from tidemark.sources.options import StreamOptions
from tidemark.sources.relay import Relay

ROWS_FORMAT = "tidemark"
RANGES_FORMAT = "tidemark-ranges"

ROWS_PER_ARROW_BATCH = 16_384


class RangesReader(DataSourceStreamReader):
    """Implements Spark's streaming offset protocol on top of a cursor.

    Spark does not pass the current offset to `latestOffset`. On restart, it first calls
    `partitions` with the last logged offset, so the cursor is only advanced there.
    """

    def __init__(self, options: StreamOptions, schema: StructType, mailbox: Mailbox):
        offset_field = options.offset_field(schema)
        self._column = offset_field.name
        self._axis = get_axis_for_type(offset_field.dataType)
        self._cursor = Cursor(self._axis, options.pace(self._axis), self._measure)
        self._logged = encode_offset(self._column, self._axis, None)
        self._mailbox = mailbox
        self._stream = {"options": options.as_dict(), "schema": schema.jsonValue()}
        self._reading: str | None = None

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        batch = self._cursor.propose()
        return encode_offset(self._column, self._axis, batch) if batch else self._logged

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._move(start, end)
        return []

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter(())

    def _measure(self) -> Bounds | None:
        last_batch = self._cursor.last
        positions = self._ask("bounds", passed=last_batch.end if last_batch else None)
        return positions and Bounds(*positions)

    def _ask(self, action: str, **kwargs: object) -> object:
        if self._reading is None:
            self._reading = self._mailbox.ask(
                action="open", process=os.getpid(), **self._stream
            )
        return self._mailbox.ask(action=action, reading=self._reading, **kwargs)

    def _move(self, start: dict, end: dict) -> Batch | None:
        """Advance the cursor to `end` and return its batch if it comes after `start`."""
        batch = decode_offset(self._column, self._axis, end)
        self._logged = end
        if batch is None or start.get("batch") == batch.number:
            self._cursor.resume(batch)
            return None
        if start.get("end") != end.get("previous"):
            raise DataLossError(f"the logged offset {end} does not follow from {start}")
        self._cursor.deliver(batch)
        return batch


class RowsReader(RangesReader):
    """Stages each batch through the relay and reads the files on executors as Arrow batches."""

    def __init__(self, options: StreamOptions, schema: StructType, mailbox: Mailbox):
        super().__init__(options, schema, mailbox)
        self._schema = to_arrow_schema(schema)
        self._landed: dict[int, list[str]] = {}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Return one partition per staged file, reusing the files if Spark replans the batch."""
        batch = self._move(start, end)
        if batch is None:
            return []
        if batch.number not in self._landed:
            self._landed = {
                batch.number: self._ask("land", low=batch.range.low, high=batch.end)
            }
        return [InputPartition(path) for path in self._landed[batch.number]]

    def latestOffset(self) -> dict:
        offset = super().latestOffset()
        if self._landed and offset == self._logged:
            self._landed = {}
            self._ask("discard")
        return offset

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_file_system(partition.value)
        with pq.ParquetFile(
            path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
        ) as file:
            for batch in file.iter_batches(ROWS_PER_ARROW_BATCH, use_threads=False):
                yield batch.cast(self._schema)


class RowsSource(DataSource):
    """`spark.readStream.format("tidemark")`: streams any Spark-readable table by offset column."""

    mailbox: Mailbox

    @classmethod
    def name(cls) -> str:
        return ROWS_FORMAT

    def schema(self) -> StructType:
        options = StreamOptions(self.options)
        schema = StructType.fromJson(
            self.mailbox.ask(action="describe", options=options.as_dict())
        )
        options.pace(get_axis_for_type(options.offset_field(schema).dataType))
        return schema

    def streamReader(self, schema: StructType) -> RowsReader:
        return RowsReader(StreamOptions(self.options), schema, self.mailbox)


class RangesSource(DataSource):
    """Emits a table's batch offsets without its rows. The declared schema is the offset column."""

    mailbox: Mailbox

    @classmethod
    def name(cls) -> str:
        return RANGES_FORMAT

    def streamReader(self, schema: StructType) -> RangesReader:
        return RangesReader(StreamOptions(self.options), schema, self.mailbox)


# On startup, each query sets these in its source's worker environment, a map that Spark shares
# across queries without a lock. Concurrent inserts corrupt the map and fail every subsequent task
# for that source. Overwriting existing keys is safe.
_PER_QUERY_ENV_VARS = (
    "SPARK_LOCAL_DIRS",
    "SPARK_AUTH_SOCKET_TIMEOUT",
    "SPARK_BUFFER_SIZE",
)

_relays: dict[SparkSession, Relay] = {}


def register(spark: SparkSession) -> Relay:
    """Register both data sources under their short names and return the session's relay."""
    with shipping_own_code():
        if spark not in _relays:
            relay = Relay(spark)
            with _as_active_session(spark), _with_worker_env_vars(
                spark, _PER_QUERY_ENV_VARS
            ):
                for source_cls in (RowsSource, RangesSource):
                    bound_cls = type(
                        source_cls.__name__, (source_cls,), {"mailbox": relay.mailbox}
                    )
                    spark.dataSource.register(bound_cls)
            _relays[spark] = relay
        return _relays[spark]


@contextmanager
def _as_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make `spark` the thread's active session.

    Spark rejects a source name that exists in the active session, even when it is being
    registered in a different one.
    """
    jvm_session_cls = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.SparkSession"
    )
    previous = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        jvm_session_cls.setActiveSession(
            previous.get() if previous.isDefined() else None
        )


@contextmanager
def _with_worker_env_vars(spark: SparkSession, names: Iterable[str]) -> Iterator[None]:
    sc = spark.sparkContext
    previous_env = spark.sparkContext.environment
    sc.environment = {**dict.fromkeys(names, ""), **previous_env}
    try:
        yield
    finally:
        sc.environment = previous_env
