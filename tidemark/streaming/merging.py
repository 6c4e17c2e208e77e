"""Sinks that merge each batch into the target's existing data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from tidemark.functions.basics import named
from tidemark.functions.offsets import offset_literal
from tidemark.offsets.axes import get_column_axis
from tidemark.offsets.ranges import Batch
from tidemark.operators.ordered import Last, aggregate_preceding
from tidemark.plans.bounds import measure_bounds, filter_by_range
from tidemark.session import cached
from tidemark.sinks.files import BatchFolders
from tidemark.sinks.keyed import KeyedTable, last_per_key
from tidemark.storage import materialize, releasing_intermediates
from tidemark.streaming.table_stream import TableStream

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

# A period's `valid_to` when it was first closed. Updates can only move `valid_to` earlier.
_FIRST_END = "_first_end"


class CurrentStateTable:
    """Sink that upserts each key's latest version by `order`, hiding it if flagged as `deleted`.

    Tombstones are stored but filtered out on read, so a late-arriving older version cannot
    restore a deleted key.
    """

    def __init__(
        self,
        stream: TableStream,
        path: str,
        key: str,
        order: Sequence[str],
        deleted: str,
    ):
        self._table = KeyedTable(stream.spark, path, stream.schema, [key], order)
        self._key = key
        self._order = order
        self._deleted = deleted

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        self._table.merge(
            last_per_key(df, [self._key], self._order), batch.number, batch.mark
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key that is not deleted."""
        return _drop_tombstones(self._table.read(), self._deleted)


class HistoryTable:
    """SCD Type 2 sink: each version is valid from its own time until the key's next version.

    Versions are ordered by `time` and then by the unique `version`, regardless of arrival order,
    so a backdated version shortens the period it falls into. Versions with a null time are ignored.

    Open and closed periods are stored separately, so that a batch's scan can skip periods that
    ended before its earliest version.
    """

    def __init__(
        self,
        stream: TableStream,
        path: str,
        key: str,
        time: str,
        version: str,
        deleted: str,
    ):
        stream.require_each_row_once()
        end_fields = [
            StructField(name, stream.schema[time].dataType)
            for name in (VALID_TO, _FIRST_END)
        ]
        closed_schema = StructType([*stream.schema, *end_fields])
        self._open = KeyedTable(stream.spark, f"{path}/open", stream.schema, [key])
        self._closed = KeyedTable(
            stream.spark, f"{path}/closed", closed_schema, [key, version]
        )
        self._key = key
        self._time = time
        self._version = version
        self._deleted = deleted

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        with cached(df.filter(named(self._time).isNotNull())) as incoming_df:
            timeline_df = incoming_df.withColumn("_is_new", lit(True)).unionByName(
                self._periods_open_to(incoming_df, batch), allowMissingColumns=True
            )
            with releasing_intermediates():
                changed_df = self._changed_periods(materialize(timeline_df, "timeline"))
                changed_df, is_open = (
                    materialize(changed_df, "periods"),
                    col(VALID_TO).isNull(),
                )
                self._closed.merge(
                    changed_df.filter(~is_open), batch.number, batch.mark
                )
                self._open.merge(changed_df.filter(is_open), batch.number, batch.mark)

    def read(self) -> DataFrame:
        """Return all validity periods. A tombstone closes the previous period and is omitted."""
        closed_df = self._closed.read().drop(_FIRST_END)
        periods_df = closed_df.unionByName(self._open.read(), allowMissingColumns=True)
        return _drop_tombstones(periods_df, self._deleted).withColumnRenamed(
            self._time, VALID_FROM
        )

    def _periods_open_to(self, incoming_df: DataFrame, batch: Batch) -> DataFrame:
        """Read the incoming keys' periods, except those ending before the earliest new version."""
        axis = get_column_axis(incoming_df.schema, self._time)
        bounds = measure_bounds(incoming_df, self._time)
        min_time = offset_literal(bounds.oldest if bounds else axis.highest, axis)
        closed_df = self._closed.read(
            batch.number, incoming_df, where=col(_FIRST_END) >= min_time
        )
        return closed_df.filter(col(VALID_TO) >= min_time).unionByName(
            self._open.read(batch.number, incoming_df), allowMissingColumns=True
        )

    def _changed_periods(self, timeline_df: DataFrame) -> DataFrame:
        key = named(self._key)
        time = named(self._time)
        next_version = col("_next")
        with_next_df = aggregate_preceding(
            timeline_df,
            [self._key, self._time, self._version],
            {"_next": Last(struct(key, time))},
            descending=True,
        )
        valid_to = when(
            next_version[self._key].eqNullSafe(key), next_version[self._time]
        )
        has_changed = col("_is_new") | ~valid_to.eqNullSafe(col(VALID_TO))
        end_columns = {VALID_TO: valid_to, _FIRST_END: coalesce(_FIRST_END, valid_to)}
        return with_next_df.filter(has_changed).withColumns(end_columns)


class InsertNewKeys:
    """Sink that appends only keys missing from the target, deduplicating rows from a lookback.

    Keys must be unique in the source and their offsets must not change. Only target rows within
    the batch's range can then match, so only the most recent batch directories are scanned.
    """

    def __init__(self, target: BatchFolders, key: str, offset_column: str):
        self._target = target
        self._key = key
        self._column = offset_column

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        low = batch.range.low
        overlapping_batches = takewhile(
            lambda batch_number: low is None
            or self._target.note(batch_number)["end"] > low,
            reversed(range(batch.number)),
        )
        existing_df = filter_by_range(
            self._target.read(overlapping_batches), self._column, batch.range
        )
        self._target(df.join(existing_df, self._key, "left_anti"), batch)
        self._target.annotate(batch.number, end=batch.end)


def _drop_tombstones(df: DataFrame, deleted: str) -> DataFrame:
    return df.filter(~named(deleted).eqNullSafe(True)).drop(deleted)
