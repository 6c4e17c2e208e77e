"""Audit checkpoint offset logs across multiple streams.

The log has one entry per planned batch: `stream_id`, `batch_no`, `offset_column`, `offset_type`,
`end_offset` as a string, and `committed_at`, which is null if the batch never finished. Rows with
the same `stream_id` and `batch_no` are duplicates and count once. `read_offset_log` builds this
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from tidemark.functions.basics import named
from tidemark.functions.offset_text import compare_keys, parse_offset, parse_sort_key
from tidemark.functions.offsets import (
    offset_literal,
    position_type,
    to_position,
    valid_offset_or_null,
)
from tidemark.offsets.axes import Axis, DecimalAxis, get_axis_for_type, is_offset_type
from tidemark.offsets.syntax import EARLIEST
from tidemark.operators.definitions import option_value
from tidemark.operators.range_totals import sum_over_ranges
from tidemark.plans.bounds import measure_all_bounds
from tidemark.sources.options import STARTING_OFFSET
from tidemark.storage import materialize

# Limits each task to sorting 2 ** BLOCK_BITS entries of a single stream.
BLOCK_BITS = 14

_ENTRY_KEY_COLUMNS = ["stream_id", "batch_no"]


def compare_with_previous(log_df: DataFrame) -> DataFrame:
    """Compare each entry's typed end offset with that of the previous entry in its stream.

    Returns the entry key, `n_skipped` batch numbers between the two, the `outcome` (advanced, same,
    rewound, invalid or type_mismatch) and, for the first three, a `comparison` of 1, 0 or -1.
    """
    sort_key = parse_sort_key(col("end_offset"), col("offset_type"))
    paired_df = _with_previous_entry(log_df, "offset_type", sort_key)
    previous = col("before")
    same_type = previous["offset_type"] == col("offset_type")
    comparison = col("comparison")
    outcome = (
        when(~same_type, "type_mismatch")
        .when(comparison == 1, "advanced")
        .when(comparison == 0, "same")
        .when(comparison == -1, "rewound")
        .otherwise("invalid")
    )
    comparison_expr = when(same_type, compare_keys(col("end"), previous["end"]))
    return paired_df.withColumn("comparison", comparison_expr).select(
        *_ENTRY_KEY_COLUMNS, "n_skipped", outcome.alias("outcome"), comparison
    )


def find_restart_points(definitions: DataFrame, log_df: DataFrame) -> DataFrame:
    """Determine whether each defined stream will `start`, `resume` or `replay` on restart.

    Returns the `action`, `next_batch_no`, `from_offset` and, for a replay, `to_offset`.
    """
    is_committed = col("committed_at").isNotNull().alias("is_committed")
    latest_df = _get_latest_entries(log_df, "end_offset", is_committed)
    starts_df = log_df.select(
        "stream_id",
        (col("batch_no") + 1).alias("batch_no"),
        col("end_offset").alias("low"),
    ).distinct()
    starting_offset = coalesce(option_value(STARTING_OFFSET), lit(EARLIEST))
    streams_df = definitions.select("stream_id", starting_offset.alias("start"))
    batch_no = col("batch_no")
    end_offset = col("end_offset")
    is_resume = col("is_committed")
    is_replay = ~col("is_committed")
    return streams_df.join(
        latest_df.join(starts_df, _ENTRY_KEY_COLUMNS, "left"), "stream_id", "left"
    ).select(
        "stream_id",
        when(is_resume, "resume")
        .when(is_replay, "replay")
        .otherwise("start")
        .alias("action"),
        when(is_resume, batch_no + 1)
        .when(is_replay, batch_no)
        .otherwise(0)
        .alias("next_batch_no"),
        when(is_resume, end_offset)
        .when(is_replay & (batch_no != 0), col("low"))
        .otherwise(col("start"))
        .alias("from_offset"),
        when(is_replay, end_offset).alias("to_offset"),
    )


def measure_backlogs(log_df: DataFrame, source: DataFrame) -> DataFrame:
    """Return the `status` and pending source row count for each stream with a committed batch.

    The status is lagging, caught_up, source_behind, or invalid if the offset cannot be parsed as
    the source column's type.
    """
    columns = _TrackedOffsetColumns(log_df, source)
    committed_df = log_df.filter(col("committed_at").isNotNull())
    positions_df = _get_latest_entries(
        committed_df, "offset_column", "end_offset"
    ).select(
        *_ENTRY_KEY_COLUMNS,
        columns.logged_end().alias("low"),
        columns.newest().alias("newest"),
    )
    positions_df = materialize(positions_df, "stream-positions")
    low, latest = col("low"), col("newest")
    ranges_df = positions_df.filter(low.isNotNull()).withColumn(
        "high", coalesce(latest, low)
    )
    status = (
        when(latest > low, "lagging")
        .when(latest == low, "caught_up")
        .otherwise("source_behind")
    )
    backlog_df = sum_over_ranges(
        columns.values(lit(1).alias("n_pending")), ranges_df, ["n_pending"]
    )
    invalid_df = positions_df.filter(low.isNull()).select(
        *_ENTRY_KEY_COLUMNS, lit("invalid"), lit(None)
    )
    return backlog_df.select(
        *_ENTRY_KEY_COLUMNS, status.alias("status"), "n_pending"
    ).union(invalid_df)


def measure_logged_batches(
    log_df: DataFrame, source: DataFrame, amount: str
) -> DataFrame:
    """Return the row count `n` and `amount_sum` that replaying each logged batch would yield now.

    A batch is included only if the immediately preceding batch is also logged, uses the same offset
    column, and both end offsets can be parsed as that column's type.
    """
    columns = _TrackedOffsetColumns(log_df, source)
    low, high = col("before.end"), col("end")
    ranges_df = (
        _with_previous_entry(log_df, "offset_column", columns.logged_end())
        .filter((col("n_skipped") == 0) & (low["column_no"] == high["column_no"]))
        .select(*_ENTRY_KEY_COLUMNS, low.alias("low"), high.alias("high"))
    )
    values_df = columns.values(
        lit(1).alias("n"),
        named(amount).isNotNull().cast("int").alias("n_amounts"),
        named(amount).alias("amount_sum"),
    )
    return sum_over_ranges(
        values_df, ranges_df, ["n", "n_amounts", "amount_sum"]
    ).select(
        *_ENTRY_KEY_COLUMNS,
        "n",
        when(col("n_amounts") > 0, col("amount_sum")).alias("amount_sum"),
    )


def _with_previous_entry(log_df: DataFrame, kind: str, end: Column) -> DataFrame:
    """Add each entry's predecessor as the struct `before`, dropping each stream's first entry.

    Both have an `end`, computed from `end_offset` and the column `kind`. `n_skipped` counts the
    missing batch numbers between them. Long logs are sorted in blocks of batch numbers, with the
    last entry of each block carried over to the next.
    """
    block = shiftright("batch_no", BLOCK_BITS).alias("block")
    entries_df = log_df.select(*_ENTRY_KEY_COLUMNS, kind, "end_offset", block)
    last_entry = max_by(struct("batch_no", kind, "end_offset"), "batch_no")
    next_block = lead("block").over(Window.partitionBy("stream_id").orderBy("block"))
    carryover_df = (
        entries_df.groupBy("stream_id", "block")
        .agg(last_entry.alias("last"))
        .select("stream_id", "last.*", next_block.alias("block"))
        .filter(col("block").isNotNull())
    )
    block_window = Window.partitionBy("stream_id", "block").orderBy("batch_no")
    return (
        entries_df.unionByName(carryover_df)
        .distinct()
        .withColumn("end", end)
        .withColumn("before", lag(struct("batch_no", kind, "end")).over(block_window))
        .filter(col("before").isNotNull())
        .withColumn("n_skipped", col("batch_no") - col("before.batch_no") - 1)
    )


def _get_latest_entries(log_df: DataFrame, *fields: str | Column) -> DataFrame:
    latest_entry = max_by(struct("batch_no", *fields), "batch_no")
    return (
        log_df.groupBy("stream_id")
        .agg(latest_entry.alias("last"))
        .select("stream_id", "last.*")
    )


class _TrackedOffsetColumns:
    """Encodes the source columns named in the log as one sort key, so one scan covers them all.

    The key is a struct of the column index and one field per value type. Only the field for that
    column's type is populated.
    """

    def __init__(self, log_df: DataFrame, source: DataFrame):
        fields = {
            field.name: field
            for field in source.schema
            if is_offset_type(field.dataType)
        }
        matched_df = log_df.filter(col("offset_column").isin(*fields))
        tracked = matched_df.agg(collect_set("offset_column")).first()[0] or fields
        self._source = source
        self._axes = {
            name: get_axis_for_type(fields[name].dataType) for name in sorted(tracked)
        }
        self._slots = sorted({_slot_type(axis) for axis in self._axes.values()})

    def values(self, *measures: Column) -> DataFrame:
        """Unpivot to one row per valid offset, with its sort key as `value` and the `measures`."""
        sort_keys = [
            self._point(name, valid_offset_or_null(named(name), axis))
            for name, axis in self._axes.items()
        ]
        unpivoted_df = self._source.select(
            explode(array(*sort_keys)).alias("value"), *measures
        )
        return unpivoted_df.filter(col("value").isNotNull())

    def logged_end(self) -> Column:
        """Return a log entry's end offset as a sort key, or null."""
        end = col("end_offset")
        return self._of_entry(
            {name: parse_offset(end, axis) for name, axis in self._axes.items()}
        )

    def newest(self) -> Column:
        """Return the source's maximum offset for a log entry's column as a sort key, or null."""
        max_offsets = {}
        for name, bounds in measure_all_bounds(self._source, list(self._axes)).items():
            axis = self._axes[name]
            typed_null = lit(None).cast(axis.name)
            max_offsets[name] = (
                offset_literal(bounds.newest, axis) if bounds else typed_null
            )
        return self._of_entry(max_offsets)

    def _of_entry(self, offsets: dict[str, Column]) -> Column:
        column = col("offset_column")
        return coalesce(
            *(
                when(column == name, self._point(name, offset))
                for name, offset in offsets.items()
            )
        )

    def _point(self, name: str, offset: Column) -> Column:
        axis = self._axes[name]
        value = offset if isinstance(axis, DecimalAxis) else to_position(offset, axis)
        slots = (
            (value if dtype == _slot_type(axis) else lit(None).cast(dtype)).alias(
                f"slot_{index}"
            )
            for index, dtype in enumerate(self._slots)
        )
        column_no = lit(list(self._axes).index(name)).alias("column_no")
        return when(offset.isNotNull(), struct(column_no, *slots))


def _slot_type(axis: Axis) -> str:
    return axis.name if isinstance(axis, DecimalAxis) else position_type(axis)
