"""Order-dependent, per-key aggregations that maintain state across batches.

Spark's keyed state would send all rows of a hot key through one task. Here each batch is first
reduced to a bounded number of partial aggregates per key, which are merged with the previous state.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, pmod
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from tidemark.functions.basics import empty_table, floor_divide, named
from tidemark.functions.offsets import position_type, to_position
from tidemark.offsets.axes import get_exact_column_axis
from tidemark.offsets.ranges import Batch, OffsetRange
from tidemark.session import cached
from tidemark.sinks.files import BATCH_NO, BatchFolders
from tidemark.sinks.keyed import KeyedTable
from tidemark.streaming.table_stream import TableStream

# Offsets are unique, so this bucket width limits the rows per key that a task has to sort.
MAX_CHAIN_LENGTH = 1 << 20


class RunningBalances:
    """Sink that tracks each key's row count `n`, `balance`, `lowest_balance` and `last_offset`.

    The balance is a running sum of `amount` from 0, ordered by the stream's unique offset, and
    `lowest_balance` is its minimum after any row. Null amounts count as 0, and rows with a null
    key are ignored.
    """

    def __init__(self, stream: TableStream, path: str, key: str, amount: str):
        stream.require_each_row_once()
        sum_type = _infer_sum_type(stream, amount)
        schema = StructType(
            [
                stream.schema[key],
                StructField("n", LongType()),
                StructField("balance", sum_type),
                StructField("lowest_balance", sum_type),
                StructField("last_offset", stream.axis.data_type),
            ]
        )
        self._table = KeyedTable(stream.spark, path, schema, [key])
        self._key = named(key)
        self._amount = coalesce(named(amount), lit(0))
        self._offset = named(stream.column)
        self._axis = get_exact_column_axis(stream.schema, stream.column)

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        partials_df = df.filter(self._key.isNotNull()).select(
            self._key,
            lit(1).alias("n"),
            self._amount.alias("balance"),
            self._amount.alias("lowest_balance"),
            self._offset.alias("last_offset"),
            lit(True).alias("_has_moved"),
        )
        for bucket in self._cells(batch.range):
            partials_df = self._chained(
                partials_df.withColumn("_cell", bucket), "_cell"
            ).drop("_cell")
        with cached(df):
            state_df = self._table.read(before=batch.number, needed_by=df)
            partials_df = state_df.withColumn("_has_moved", lit(False)).unionByName(
                partials_df
            )
            updated_df = self._chained(partials_df).filter("_has_moved")
            self._table.merge(updated_df, batch.number, batch.mark)

    def read(self) -> DataFrame:
        """Return the current balances, one row per key."""
        return self._table.read()

    def _cells(self, offset_range: OffsetRange) -> Iterator[Column]:
        """Yield bucket expressions of increasing width until the range spans few enough buckets."""
        low = self._axis.lowest if offset_range.low is None else offset_range.low
        position = to_position(col("last_offset"), self._axis)
        width = MAX_CHAIN_LENGTH
        while width < offset_range.high - low:
            yield position - pmod(
                position, lit(str(width)).cast(position_type(self._axis))
            )
            width *= MAX_CHAIN_LENGTH

    def _chained(self, partials_df: DataFrame, *within: str) -> DataFrame:
        """Merge partial aggregates in offset order. Each covers from one row to a full history."""
        window = Window.partitionBy(self._key, *within).orderBy("last_offset")
        opening_balance = F.sum("balance").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        lowest_balance = coalesce(opening_balance, lit(0)) + col("lowest_balance")
        return (
            partials_df.withColumn("lowest_balance", lowest_balance)
            .groupBy(self._key, *within)
            .agg(
                F.sum("n").alias("n"),
                F.sum("balance").alias("balance"),
                F.min("lowest_balance").alias("lowest_balance"),
                F.max("last_offset").alias("last_offset"),
                F.max("_has_moved").alias("_has_moved"),
            )
        )


class Sessions:
    """Sink that sessionizes rows by key, splitting where offsets are more than `gap` apart.

    Each session has `first_time`, `last_time`, `n` and `amount_sum`. Rows with a null key are
    ignored. A batch reads only the sessions left open by the previous batch.
    """

    def __init__(self, stream: TableStream, path: str, key: str, amount: str, gap: str):
        stream.require_each_row_once()
        schema = StructType(
            [
                stream.schema[key],
                StructField("first_time", stream.axis.data_type),
                StructField("last_time", stream.axis.data_type),
                StructField("n", LongType()),
                StructField("amount_sum", _infer_sum_type(stream, amount)),
                StructField("is_open", BooleanType()),
            ]
        )
        self._folders = BatchFolders(stream.spark, path, schema)
        self._schema = schema
        self._key = named(key)
        self._amount = named(amount)
        self._time = named(stream.column)
        self._axis = stream.axis
        self._gap = stream.fixed_span(gap)

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        # Buckets are one gap wide, so a key's rows in the same bucket always share a session.
        bucket = floor_divide(to_position(self._time, self._axis), self._gap).alias(
            "_cell"
        )
        partials_df = (
            df.filter(self._key.isNotNull())
            .groupBy(self._key, bucket)
            .agg(
                F.min(self._time).alias("first_time"),
                F.max(self._time).alias("last_time"),
                count("*").alias("n"),
                F.sum(self._amount).alias("amount_sum"),
            )
            .drop("_cell")
        )
        previous_df = self._folders.read([batch.number - 1] if batch.number else [])
        open_sessions_df = previous_df.filter("is_open").drop("is_open", BATCH_NO)
        sessions_df = self._joined(open_sessions_df.unionByName(partials_df))
        is_open = to_position(col("last_time"), self._axis) + self._gap > batch.end
        self._folders(
            sessions_df.withColumn("is_open", is_open).to(self._schema), batch
        )

    def read(self) -> DataFrame:
        """Return all sessions so far. `is_open` marks those that a later row could still extend."""
        batch_numbers = self._folders.numbers()
        is_current = ~col("is_open") | (col(BATCH_NO) == max(batch_numbers, default=0))
        return self._folders.read(batch_numbers).filter(is_current).drop(BATCH_NO)

    def _joined(self, partials_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(self._key).orderBy("first_time")
        start, end = (
            to_position(col(name), self._axis) for name in ("first_time", "last_time")
        )
        return (
            partials_df.withColumn(
                "_is_start", start - lag(end).over(window) > self._gap
            )
            .withColumn("_session", count_if("_is_start").over(window))
            .groupBy(self._key, "_session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("n").alias("n"),
                F.sum("amount_sum").alias("amount_sum"),
            )
        )


def _infer_sum_type(stream: TableStream, amount: str) -> DataType:
    return (
        empty_table(stream.spark, stream.schema)
        .agg(F.sum(named(amount)))
        .schema[0]
        .dataType
    )
