"""Incremental streaming from a growing table using an offset column."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named
from tidemark.offsets.axes import IntegerAxis, Position, get_axis_for_type, find_field
from tidemark.offsets.cursor import Cursor
from tidemark.offsets.ranges import Batch, Bounds, OffsetRange, decode_offset
from tidemark.plans.bounds import range_for_batches
from tidemark.session import cached
from tidemark.sources.datasource import RANGES_FORMAT, ROWS_FORMAT, register
from tidemark.sources.options import (
    FIRST_BATCH,
    SHARED_RELATION,
    LOOKBACK,
    CURSOR_OPTIONS,
    RANGE,
    START_AFTER,
    STARTING_OFFSET,
    StreamOptions,
)
from tidemark.sources.relations import Relation, SparkRelation, open_relation
from tidemark.streaming import runs
from tidemark.streaming.checkpoints import Checkpoint

logger = logging.getLogger(__name__)

# Called once per batch, in order. A batch that was not committed is replayed.
Sink = Callable[[DataFrame, Batch], None]


class TableStream:
    """A stream definition, validated against its source on construction.

    `catch_up`, `run_once` and `start` pass each batch to a sink as a batch DataFrame that Spark
    reads natively, so predicate pushdown and column pruning apply. `frame` returns a streaming
    DataFrame for Spark's stateful operators and sinks. Both modes work with every source.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        relation: Relation | None = None,
        **options: object,
    ):
        self.spark = spark
        self.options = StreamOptions(options)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._relation = relation or open_relation(spark, self.options, declared_schema)
        self.schema = self.options.stream_schema(self._relation.schema, declared_schema)
        offset_field = self.options.offset_field(self.schema)
        self.column = offset_field.name
        self.axis = get_axis_for_type(offset_field.dataType)
        self.pace = self.options.pace(self.axis)

    @classmethod
    def over(cls, df: DataFrame, **options: object) -> TableStream:
        """Stream from a DataFrame. Files added after the DataFrame was created are not read."""
        relation = SparkRelation(StreamOptions(options), lambda: df)
        return cls(df.sparkSession, relation=relation, **options)

    def in_batches(self, num_batches: int) -> TableStream:
        """Return a copy with the smallest range that covers the current table in `num_batches`."""
        if not isinstance(self.axis, IntegerAxis):
            raise DefinitionError(
                f"give {self.column} a {RANGE}, since it is no integer"
            )
        return self._changed({RANGE: range_for_batches(self.bounds(), num_batches)})

    def after(self, mark: dict | None) -> TableStream:
        """Return a stream for a new checkpoint that resumes from a sink's `last_mark`, if any.

        It starts strictly after that batch's end offset and continues its batch numbering, so it
        can resume after a backfill or a lost checkpoint without overwriting existing batches.
        """
        last_batch = self.batch_in(mark)
        if last_batch is None:
            return self
        start_options = {
            STARTING_OFFSET: None,
            START_AFTER: self.axis.format(last_batch.end),
        }
        return self._changed({**start_options, FIRST_BATCH: last_batch.number + 1})

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        """Return the source's current offset bounds. Offsets below `passed` may be skipped."""
        return self._relation.bounds(passed)

    def read(self, wanted: OffsetRange, refresh: bool = False) -> DataFrame:
        """Read the stream's columns for a range. `refresh` picks up files added since `bounds`."""
        if refresh:
            self._relation.refresh()
        return self._relation.read(wanted).select(*map(named, self.schema.names))

    def files_in(self, wanted: OffsetRange) -> list[str]:
        """List the files in the source directory that are scanned when reading the range."""
        return self._relation.files_in(wanted)

    def catch_up(self, sink: Sink, checkpoint_path: str) -> list[Batch]:
        """Process batches until one ends at the latest offset, then stop and return them.

        Rows that arrive during the final batch are left for the next run, so the run terminates
        even if the table is written to continuously.
        """
        with closing(self._relation):
            return self._run(runs.catch_up, sink, checkpoint_path)

    def run_once(self, sink: Sink, checkpoint_path: str) -> list[Batch]:
        """Process at most one batch, then stop and return it in a list."""
        with closing(self._relation):
            return self._run(runs.run_once, sink, checkpoint_path)

    def start(
        self, sink: Sink, checkpoint_path: str, interval: str, count_rows: bool = False
    ) -> StreamingQuery:
        """Start a query that polls for new rows at an `interval`, e.g. "30 seconds", until stopped.

        With `count_rows`, rows are read through the streaming query, as with `frame`, so that its
        progress reports include input row counts.
        """

        def count_and_write(df: DataFrame, batch: Batch) -> None:
            with cached(df):
                df.count()
                sink(df, batch)

        if count_rows:
            writer = self.writer(self.frame(), count_and_write, checkpoint_path)
        else:
            relation_handle = register(self.spark).lend(lambda: self._relation)
            writer = self._direct_writer(relation_handle, sink, checkpoint_path)
        return runs.start(writer.trigger(processingTime=interval))

    def frame(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the source as a streaming DataFrame with `columns` and the offset column.

        Each micro-batch is one offset range, staged in the shared directory. Spark cannot prune
        the columns of a Python source, so specify only those that the query needs.
        """
        relation_handle = register(self.spark).lend(self._relation.fork)
        return self._source(ROWS_FORMAT, relation_handle, columns or self.schema.names)

    def writer(
        self, stream_df: DataFrame, sink: Sink, checkpoint_path: str
    ) -> DataStreamWriter:
        """Build a writer that passes this stream's `frame`, or a derived DataFrame, to `sink`."""
        checkpoint = Checkpoint(self.spark, checkpoint_path)

        def process_batch(df: DataFrame, micro_batch_id: int) -> None:
            if batch := self.batch_in(checkpoint.mark(micro_batch_id)):
                logger.info("delivering %s", batch.mark)
                sink(df, batch)

        return stream_df.writeStream.foreachBatch(process_batch).options(
            checkpointLocation=checkpoint.folder.uri
        )

    def fixed_span(self, text: str) -> int:
        """Parse a span on the stream's axis, requiring the same exact length at every offset."""
        span = self.axis.parse_span(text)
        if not isinstance(span, int):
            raise DefinitionError(
                f"{text!r} has no fixed exact length on {self.axis.name} offsets"
            )
        return span

    def require_each_row_once(self) -> None:
        """Raise if a lookback is set, for sinks that would double-count or duplicate its rows."""
        if self.pace.lookback is not None:
            raise DefinitionError(f"this sink cannot follow a stream with a {LOOKBACK}")

    def batch_in(self, entry: dict | None) -> Batch | None:
        """Decode the last batch recorded in one of this stream's checkpoint entries."""
        return decode_offset(self.column, self.axis, entry) if entry else None

    def _changed(self, overrides: dict[str, object]) -> TableStream:
        options = self.options.as_dict(**overrides)
        return TableStream(self.spark, self.schema, self._relation, **options)

    def _source(
        self, source_format: str, relation_handle: str, columns: Sequence[str]
    ) -> DataFrame:
        names = dict.fromkeys([*columns, self.column])
        cursor_options = {
            name: value for name in CURSOR_OPTIONS if (value := self.options.get(name))
        }
        reader = (
            self.spark.readStream.format(source_format)
            .options(**cursor_options)
            .option(SHARED_RELATION, relation_handle)
        )
        return reader.schema(
            StructType([find_field(self.schema, name) for name in names])
        ).load()

    def _direct_writer(
        self, relation_handle: str, sink: Sink, checkpoint_path: str
    ) -> DataStreamWriter:
        """Build a query that only plans, logs and replays ranges. The sink gets a batch read."""
        ranges_df = self._source(RANGES_FORMAT, relation_handle, [])
        return self.writer(
            ranges_df,
            lambda _, batch: sink(self.read(batch.range), batch),
            checkpoint_path,
        )

    def _run(
        self,
        run_query: Callable[[DataStreamWriter], None],
        sink: Sink,
        checkpoint_path: str,
    ) -> list[Batch]:
        checkpoint = Checkpoint(self.spark, checkpoint_path)
        last_entry = checkpoint.last_logged()
        last_batch = self.batch_in(last_entry)
        backlog = _BacklogTracker(self, last_batch.end if last_batch else None)
        if last_entry and last_entry == checkpoint.last_committed():
            cursor = Cursor(self.axis, self.pace, lambda: backlog.known)
            cursor.resume(last_batch)
            if cursor.propose() is None:
                return []
        processed_batches = []

        def write_and_record(df: DataFrame, batch: Batch) -> None:
            sink(df, batch)
            processed_batches.append(batch)

        with register(self.spark).lending(backlog) as relation_handle:
            run_query(
                self._direct_writer(relation_handle, write_and_record, checkpoint_path)
            )
        return processed_batches


class _BacklogTracker(Relation):
    """Source wrapper that stops refreshing bounds once a run has caught up, so it can terminate."""

    def __init__(self, stream: TableStream, passed: Position | None):
        super().__init__(stream.options, stream.schema)
        self._stream = stream
        self._measured_at = passed
        self.known = stream.bounds(passed)

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        has_advanced = self.known is not None and passed not in (
            None,
            self._measured_at,
        )
        if has_advanced and passed < self._stream.pace.reach(self._axis, self.known):
            self.known, self._measured_at = self._stream.bounds(passed), passed
        return self.known
