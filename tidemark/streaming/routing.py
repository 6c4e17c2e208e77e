"""Sinks that validate or enrich rows and route them to the appropriate table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.errors import BadPayloadError
from tidemark.functions.basics import named
from tidemark.functions.offsets import offset_literal
from tidemark.offsets.axes import get_column_axis
from tidemark.offsets.ranges import Batch, OffsetRange
from tidemark.operators.joins import join_as_of, prefilter_by_keys
from tidemark.operators.payloads import ERROR_COLUMN, RECORD_COLUMN, with_record
from tidemark.plans.bounds import measure_bounds, filter_by_range
from tidemark.session import cached
from tidemark.sinks.files import BatchFolders
from tidemark.sinks.keyed import KeyedTable, last_per_key
from tidemark.storage import materialize, releasing_intermediates
from tidemark.streaming.table_stream import TableStream

ROUTE = "route"
ON_TIME = "on_time"


class LateRowRouter:
    """Sink that routes rows to `main`, or to `side` if they are late or their `time` is null.

    A row is late when its time is before the watermark: the maximum time in all previous batches
    minus `tolerance`. The `route` column is on_time, late or no_time.
    """

    def __init__(self, stream: TableStream, path: str, time: str, tolerance: str):
        stream.require_each_row_once()
        schema = StructType([*stream.schema, StructField(ROUTE, StringType())])
        self.main = BatchFolders(stream.spark, f"{path}/main", schema)
        self.side = BatchFolders(stream.spark, f"{path}/side", schema)
        self._time = time
        self._axis = get_column_axis(stream.schema, time)
        self._tolerance = self._axis.parse_span(tolerance)

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        axis, time = self._axis, named(self._time)
        max_time = (
            self.main.note(batch.number - 1)["newest"] if batch.number else axis.lowest
        )
        watermark = offset_literal(
            max(axis.shift(max_time, -self._tolerance), axis.lowest), axis
        )
        route = (
            when(time.isNull(), "no_time")
            .when(time < watermark, "late")
            .otherwise(ON_TIME)
        )
        with cached(df.withColumn(ROUTE, route)) as routed_df:
            bounds = measure_bounds(routed_df, self._time)
            self.main(routed_df.filter(col(ROUTE) == ON_TIME), batch)
            self.side(routed_df.filter(col(ROUTE) != ON_TIME), batch)
        self.main.annotate(
            batch.number, newest=max(max_time, bounds.newest) if bounds else max_time
        )


class RecordLoader:
    """Sink that parses a JSON `payload` with `record_schema` and appends it to `loaded` with `key`.

    Invalid rows are written in full to `quarantine`, along with their `error`. In `strict` mode,
    the first batch with an invalid row fails the stream instead, and none of that batch is written.
    """

    def __init__(
        self,
        stream: TableStream,
        path: str,
        key: str,
        payload: str,
        record_schema: StructType,
        strict: bool = False,
    ):
        stream.require_each_row_once()
        loaded_schema = StructType([stream.schema[key], *record_schema])
        quarantine_schema = StructType(
            [*stream.schema, StructField(ERROR_COLUMN, StringType())]
        )
        self.loaded = BatchFolders(stream.spark, f"{path}/loaded", loaded_schema)
        self.quarantine = BatchFolders(
            stream.spark, f"{path}/quarantine", quarantine_schema
        )
        self._key = key
        self._payload = payload
        self._record = record_schema
        self._strict = strict

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        with cached(with_record(df, self._payload, self._record)) as parsed_df:
            invalid_df = parsed_df.filter(col(ERROR_COLUMN).isNotNull()).drop(
                RECORD_COLUMN
            )
            if self._strict:
                self._refuse(invalid_df, batch)
            else:
                self.quarantine(invalid_df, batch)
            valid_df = parsed_df.filter(col(ERROR_COLUMN).isNull())
            self.loaded(valid_df.select(named(self._key), f"{RECORD_COLUMN}.*"), batch)

    def _refuse(self, invalid_df: DataFrame, batch: Batch) -> None:
        count, first_error = invalid_df.agg(
            F.count("*"), F.min(struct(named(self._key), ERROR_COLUMN))
        ).first()
        if count:
            raise BadPayloadError(
                f"batch {batch.number} holds {count} bad payloads; "
                f"the first is {self._key} {first_error[0]} ({first_error[1]})"
            )


class AsOfEnricher:
    """Sink that appends each row to `enriched` with `columns` from the version as of its `time`.

    `version_order` lists the versions' time column followed by any tiebreakers. The added columns
    are null if no version matches or the effective version is flagged as `deleted`.

    If `time` is the stream's offset column, each key's effective version is kept as state between
    batches, and a batch reads only the versions in its range. These must be complete when it runs.
    """

    def __init__(
        self,
        stream: TableStream,
        path: str,
        versions_df: DataFrame,
        key: str,
        time: str,
        version_order: Sequence[str],
        deleted: str,
        columns: Sequence[str],
    ):
        stream.require_each_row_once()
        schema = StructType(
            [*stream.schema, *(versions_df.schema[name] for name in columns)]
        )
        self.enriched = BatchFolders(stream.spark, path, schema)
        required_columns = dict.fromkeys([key, *version_order, deleted, *columns])
        self._versions = versions_df.select(*map(named, required_columns))
        self._key = key
        self._time = time
        self._version_order = version_order
        self._carried = None
        if time == stream.column:
            effective_version = f"{path}/_in_force", self._versions.schema, [key]
            self._carried = KeyedTable(stream.spark, *effective_version)
        effective_version = col("_in_force")
        is_active = ~effective_version[deleted].eqNullSafe(True)
        self._added = {
            name: when(is_active, effective_version[name]) for name in columns
        }

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        with cached(df), releasing_intermediates():
            versions_df = materialize(self._versions_for(df, batch), "versions")
            joined_df = join_as_of(
                df, versions_df, self._key, self._time, self._version_order, "_in_force"
            )
            self.enriched(joined_df.withColumns(self._added).drop("_in_force"), batch)

    def _versions_for(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the candidate versions for the batch's keys.

        If `time` is the offset column, update the state and return only the versions in the
        batch's range plus each key's latest version before it.
        """
        if self._carried is None:
            return prefilter_by_keys(self._versions, df, self._key)
        batch_range = OffsetRange(batch.previous_end, batch.end)
        new_versions_df = filter_by_range(
            self._versions, self._version_order[0], batch_range
        )
        latest_df = last_per_key(new_versions_df, [self._key], self._version_order)
        self._carried.merge(latest_df, batch.number, batch.mark)
        state_df = self._carried.read(before=batch.number, needed_by=df)
        return state_df.unionByName(prefilter_by_keys(new_versions_df, df, self._key))
