"""Compute the bounds of offset columns, and filter or count rows by offset range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, struct

from tidemark.functions.basics import named
from tidemark.functions.offsets import (
    in_range,
    is_valid_offset,
    to_position,
    valid_offset_or_null,
)
from tidemark.offsets.axes import FloatingAxis, get_column_axis
from tidemark.offsets.ranges import Bounds, OffsetRange


def offset_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `<column>_min` and `<column>_max` over each column's valid offsets."""
    agg_exprs = []
    for column in columns:
        offset = valid_offset_or_null(named(column), get_column_axis(df.schema, column))
        agg_exprs += [
            F.min(offset).alias(f"{column}_min"),
            F.max(offset).alias(f"{column}_max"),
        ]
    return df.agg(*agg_exprs)


def measure_all_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Bounds | None]:
    """Return each column's bounds as axis positions, or None for a column with no valid offsets."""
    axes = {column: get_column_axis(df.schema, column) for column in columns}
    min_max_exprs = [
        array(
            *(
                to_position(named(f"{column}_{suffix}"), axis)
                for suffix in ("min", "max")
            )
        )
        for column, axis in axes.items()
    ]
    (bounds_row,) = offset_bounds(df, list(axes)).select(*min_max_exprs).collect()
    bounds = {}
    for (column, axis), min_max in zip(axes.items(), bounds_row):
        as_position = axis.position_of if isinstance(axis, FloatingAxis) else int
        bounds[column] = None if None in min_max else Bounds(*map(as_position, min_max))
    return bounds


def measure_bounds(df: DataFrame, column: str) -> Bounds | None:
    """Return the bounds of a single column as axis positions."""
    return measure_all_bounds(df, [column])[column]


def range_for_batches(bounds: Bounds | None, num_batches: int) -> str:
    """Return the smallest integer range width that covers `bounds` in `num_batches` batches."""
    width = bounds.newest - bounds.oldest if bounds else 0
    return str(max(1, -(-width // num_batches)))


def filter_by_range(df: DataFrame, column: str, wanted: OffsetRange) -> DataFrame:
    """Return the rows whose offset is in `wanted`, using a predicate pushed down to the scan."""
    return df.filter(
        in_range(named(column), get_column_axis(df.schema, column), wanted)
    )


def read_range(
    df: DataFrame, column: str, low: str | None, high: str, closed: bool = False
) -> DataFrame:
    """Return the rows in `(low, high]`, or `[low, high]` if `closed`, given bounds as strings."""
    offset_range = OffsetRange.parse(
        get_column_axis(df.schema, column), low, high, closed
    )
    return filter_by_range(df, column, offset_range)


def count_in_ranges(
    df: DataFrame, bounds_by_column: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count the rows each kind of batch would read for each column and its bounds, in one scan.

    Subsequent batches exclude the lower bound, a first batch with an explicit start includes it,
    and a first batch from the earliest offset has no lower bound. No batch reads invalid offsets.
    """
    summaries = []
    for column, (low, high) in bounds_by_column.items():
        offset, axis = named(column), get_column_axis(df.schema, column)
        ranges = {
            "n_open_closed": OffsetRange.parse(axis, low, high),
            "n_closed": OffsetRange.parse(axis, low, high, closed=True),
            "n_up_to": OffsetRange.parse(axis, None, high),
        }
        counts = [
            count_if(in_range(offset, axis, offset_range)).alias(name)
            for name, offset_range in ranges.items()
        ]
        invalid_count = count_if(~is_valid_offset(offset, axis)).alias("n_unreadable")
        summaries.append(
            struct(lit(column).alias("offset_column"), *counts, invalid_count)
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
