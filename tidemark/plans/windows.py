"""Compute, in one job, the batch windows a rate-limited stream would read from a table.

Window 0 is `[start, start + range]`, each subsequent window is
`(previous end, previous end + range]`, and the last is truncated at the maximum offset.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, size, when
from pyspark.sql.types import DataType, DoubleType

from tidemark.functions.basics import let, named, number_array, union_all
from tidemark.functions.offsets import (
    exact_divide,
    select_exact_type,
    from_position,
    in_range,
    position_type,
    to_position,
)
from tidemark.offsets.axes import Axis, DecimalAxis, Span, get_column_axis
from tidemark.offsets.ranges import Bounds, OffsetRange
from tidemark.operators.search import SortedValues, count_below_in_sequence
from tidemark.plans.bounds import measure_all_bounds, measure_bounds, range_for_batches

WINDOW_NO = "window_no"

# Up to this many windows, binary search is faster than high-precision decimal division.
MAX_SEARCHED_DECIMAL_WINDOWS = 1_000


class WindowGrid:
    """A grid of `count` numbered windows covering `bounds`; empty if `bounds` is None."""

    count: int

    def __init__(self, axis: Axis, bounds: Bounds | None):
        self.axis = axis
        self._is_empty = bounds is None
        self._first, self._last = (bounds.oldest, bounds.newest) if bounds else (0, 0)
        self.width = self._last - self._first

    def covers(self, offset: Column) -> Column:
        """Return whether the offset falls in any window."""
        full_range = OffsetRange(self.axis.just_below(self._first), self._last)
        return lit(False) if self._is_empty else in_range(offset, self.axis, full_range)

    def assign(
        self, df: DataFrame, column: str, output_col: str = WINDOW_NO
    ) -> DataFrame:
        """Add each row's window number, or null if its offset is outside the grid."""
        windowed_df = self._numbered(
            df, to_position(named(column), self.axis), output_col
        )
        return windowed_df.withColumn(
            output_col, when(self.covers(named(column)), col(output_col))
        )

    def covered(self, df: DataFrame, column: str) -> DataFrame:
        """Return only the rows that fall in a window, each with its `window_no`."""
        in_range_df = df.filter(self.covers(named(column)))
        return self._numbered(
            in_range_df, to_position(named(column), self.axis), WINDOW_NO
        )

    def edge(self, window_no: Column) -> Column:
        """Return a window's start position, which is also the end of the previous window."""
        raise NotImplementedError

    def _numbered(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        raise NotImplementedError


class FixedWidthGrid(WindowGrid):
    """Windows of a fixed, exact width. Rows are assigned by division, whatever the window count."""

    def __init__(self, axis: Axis, bounds: Bounds | None, step: int):
        super().__init__(axis, bounds)
        self._step = min(step, max(self.width, 1))
        self.count = max(1, -(-self.width // self._step)) if bounds else 0
        self._arithmetic = select_exact_type(4 * max(-self._first, self._last))

    def edge(self, window_no: Column) -> Column:
        window_start = self._exact(self._first) + window_no * self._exact(self._step)
        return when(window_no < self.count, window_start).otherwise(
            self._exact(self._last)
        )

    def _numbered(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        relative_position = position.try_cast(self._arithmetic) - self._exact(
            self._first + 1
        )
        distance = greatest(relative_position, self._exact(0))
        window_no = exact_divide(distance, self._exact(self._step), self._arithmetic)
        return df.withColumn(output_col, window_no)

    def _exact(self, value: int) -> Column:
        return lit(str(value)).cast(self._arithmetic)


class ExplicitGrid(WindowGrid):
    """Windows with precomputed edges, for small decimal grids or calendar-bounded month grids."""

    def __init__(self, axis: Axis, bounds: Bounds | None, step: Span):
        super().__init__(axis, bounds)
        last = axis.rounded(self._last)
        edges = [axis.rounded(self._first)]
        position = axis.shift(self._first, step)
        while axis.rounded(position) < last:
            edges.append(axis.rounded(position))
            position = axis.shift(position, step)
        self.count = len(edges) if bounds else 0
        self._edges = SortedValues.of_numbers(
            [*edges, last], DataType.fromDDL(position_type(axis))
        )

    def edge(self, window_no: Column) -> Column:
        return self._edges.at(window_no.cast("int"))

    def _numbered(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        window_no = greatest(col(output_col) - 1, lit(0)).cast("bigint")
        return self._edges.count_below(df, position, output_col).withColumn(
            output_col, window_no
        )


class FloatingPointGrid(WindowGrid):
    """Windows whose edges follow a floating-point running sum, including its rounding error.

    Between consecutive powers of two, every addition rounds the same way, so the edges form at most
    a few hundred runs (arithmetic progressions), regardless of the window count. Each row is
    assigned by a binary search for its run, then another for its index within that run.
    """

    def __init__(self, axis: Axis, bounds: Bounds | None, step: float):
        super().__init__(axis, bounds)
        starts, strides, lengths = zip(
            *_iter_progressions(axis, self._first, self._last, step)
        )
        first_windows = list(accumulate(lengths, initial=0))
        self.count = first_windows[-1] if bounds else 0
        self._longest = max(lengths)
        self._rounded_starts = SortedValues.of_numbers(
            [*map(axis.rounded, starts)], DoubleType()
        )
        self._starts = number_array(starts, "double")
        self._strides = number_array(strides, "double")
        self._firsts = number_array(first_windows, "bigint")

    def edge(self, window_no: Column) -> Column:
        run = (
            size(F.filter(self._firsts, lambda first_window: first_window <= window_no))
            - 1
        )
        window_start = let(
            run, lambda run: self._edge_in(run, window_no - get(self._firsts, run))
        )
        return when(window_no < self.count, window_start).otherwise(
            self.axis.rounded(self._last)
        )

    def _numbered(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        df = self._rounded_starts.count_below(df, position, "_run")
        run = greatest(col("_run") - 1, lit(0))
        first_window = get(self._firsts, run)

        def get_inner_edge(index: Column) -> Column:
            is_inner = first_window + index + 1 < get(self._firsts, run + 1)
            return when(is_inner, self._edge_in(run, index + 1))

        indexed_df = count_below_in_sequence(
            df, position, get_inner_edge, self._longest - 1, output_col
        )
        return indexed_df.withColumn(output_col, first_window + col(output_col)).drop(
            "_run"
        )

    def _edge_in(self, run: Column, index: Column) -> Column:
        position = get(self._starts, run) + index * get(self._strides, run)
        return position.cast(self.axis.name).cast("double")


def _iter_progressions(
    axis: Axis, first: float, last: float, step: float
) -> Iterator[tuple]:
    """Yield `(start, stride, length)` for each arithmetic progression of window start positions."""

    def reaches_end(position: float) -> bool:
        return axis.rounded(position) >= axis.rounded(last)

    if reaches_end(first):
        yield first, 0.0, 1
    start = first
    while not reaches_end(start):
        next_start = axis.shift(start, step)
        stride, exponent = next_start - start, math.frexp(start)[1]
        # Floating-point spacing changes at the next power of two.
        power_of_two = math.ldexp(0.5, exponent)
        headroom = (
            power_of_two - start + power_of_two if start > 0 else -start - power_of_two
        )
        if headroom > 3 * stride and next_start + step - next_start == stride:
            indices = range(int(headroom // stride) - 1)
            length = bisect_left(
                indices, True, key=lambda i: reaches_end(start + i * stride)
            )
            yield start, stride, length
            start += length * stride
        else:
            yield start, 0.0, 1
            start = next_start


def build_window_grid(
    axis: Axis, bounds: Bounds | None, step: str, start: str | None = None
) -> WindowGrid:
    """Build a grid of `step`-wide windows over `bounds`, from `start` or the minimum offset."""
    span = axis.parse_span(step)
    if start is not None:
        start_position = axis.parse(start)
        is_start_reached = bounds and axis.rounded(start_position) <= axis.rounded(
            bounds.newest
        )
        bounds = Bounds(start_position, bounds.newest) if is_start_reached else None
    if isinstance(span, float):
        return FloatingPointGrid(axis, bounds, span)
    if isinstance(span, int):
        grid = FixedWidthGrid(axis, bounds, span)
        if (
            not isinstance(axis, DecimalAxis)
            or grid.count > MAX_SEARCHED_DECIMAL_WINDOWS
        ):
            return grid
    return ExplicitGrid(axis, bounds, span)


def measure_grid(
    df: DataFrame, column: str, step: str, start: str | None = None
) -> WindowGrid:
    """Compute a column's bounds and build its window grid."""
    return build_window_grid(
        get_column_axis(df.schema, column), measure_bounds(df, column), step, start
    )


def count_per_bucket(
    df: DataFrame, bucket: Column, num_buckets: int, output_col: str
) -> DataFrame:
    """Count rows in buckets 0 to `num_buckets - 1`, as `output_col` and `n`, including zeros."""
    zeros_df = df.sparkSession.range(num_buckets).select(
        col("id").alias(output_col), lit(0).alias("n")
    )
    return (
        zeros_df.union(df.select(bucket, lit(1)))
        .groupBy(output_col)
        .agg(F.sum("n").alias("n"))
    )


def plan_windows(
    df: DataFrame, column: str, step: str, start: str | None = None
) -> DataFrame:
    """Return `window_no`, `lo`, `hi` and row count `n` for every window, including empty ones."""
    return _plan(df, column, measure_grid(df, column, step, start))


def plan_equal_windows(df: DataFrame, column: str, max_windows: int) -> DataFrame:
    """Plan at most `max_windows` windows over an integer column, using the smallest width."""
    bounds = measure_bounds(df, column)
    step = range_for_batches(bounds, max_windows)
    return _plan(
        df, column, build_window_grid(get_column_axis(df.schema, column), bounds, step)
    )


def plan_windows_of_columns(
    df: DataFrame, steps: Mapping[str, str], bound_type: str
) -> DataFrame:
    """Union the window plans of several columns, casting their bounds to `bound_type`."""
    bounds = measure_all_bounds(df, list(steps))
    plans = []
    for column, step in steps.items():
        plan_df = _plan(
            df,
            column,
            build_window_grid(get_column_axis(df.schema, column), bounds[column], step),
        )
        bound_cols = (col(name).cast(bound_type).alias(name) for name in ("lo", "hi"))
        plans.append(
            plan_df.select(
                lit(column).alias("offset_column"), WINDOW_NO, *bound_cols, "n"
            )
        )
    return union_all(plans)


def _plan(df: DataFrame, column: str, grid: WindowGrid) -> DataFrame:
    window_no = col(WINDOW_NO)
    return count_per_bucket(
        grid.covered(df, column), window_no, grid.count, WINDOW_NO
    ).select(
        WINDOW_NO,
        from_position(grid.edge(window_no), grid.axis).alias("lo"),
        from_position(grid.edge(window_no + 1), grid.axis).alias("hi"),
        "n",
    )
