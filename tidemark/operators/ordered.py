"""Distributed running aggregates over a globally ordered table.

An unpartitioned window, or a window over one hot key, runs in a single task. This module uses a
sample to range-partition rows into slices of roughly equal size. Each slice is windowed separately
and combined with the aggregate of the preceding slices, read from a table with one row per slice.
Split points are literals in the plan, so slice assignment is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tidemark.functions.basics import named
from tidemark.operators.search import SortedValues

SLICE = "_slice"
_SALT = "_salt"

ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 15
MAX_SPLIT_POINTS = 32_768
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True, eq=False)
class Aggregator:
    """An associative aggregation over a column's non-null values; null if there are none."""

    value: Column

    def in_order(self, values: Column) -> Column:
        """Return the window function to apply to sorted rows."""
        raise NotImplementedError

    def combine(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of two adjacent ranges."""
        raise NotImplementedError

    def unordered(self, key: Column, descending: bool) -> Column:
        """Return the aggregate expression for unsorted rows."""
        return self.in_order(self.value)


class Sum(Aggregator):
    """The sum of the values."""

    def in_order(self, values: Column) -> Column:
        return F.sum(values)

    def combine(self, earlier: Column, later: Column) -> Column:
        return coalesce(earlier + later, earlier, later)


class Max(Aggregator):
    """The maximum value."""

    def in_order(self, values: Column) -> Column:
        return F.max(values)

    def combine(self, earlier: Column, later: Column) -> Column:
        return greatest(earlier, later)


class Last(Aggregator):
    """The last non-null value in sort order."""

    def in_order(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def combine(self, earlier: Column, later: Column) -> Column:
        return coalesce(later, earlier)

    def unordered(self, key: Column, descending: bool) -> Column:
        agg_fn = min_by if descending else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), key))


def with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a `_slice` ID, non-decreasing in `order_by`, with up to `2 * MAX_SPLIT_POINTS + 1` values.

    Rows equal to a split point get their own odd-numbered slice. Any value frequent enough to
    overfill a slice becomes a split point, so only odd-numbered slices can be large, and all rows
    in such a slice share the same sort key.
    """
    key = _key(order_by)
    row_count = max(df.count(), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        MAX_SPLIT_POINTS,
        max(SLICES_PER_CORE * cores, math.ceil(row_count / ROWS_PER_SLICE)),
    )
    sample_df = df.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0)
    split_points = SortedValues.collect(
        sample_df.select(key.alias("key")), at_most=num_slices
    )
    index = col(SLICE)
    is_split_point = split_points.at(index).eqNullSafe(key).cast("int")
    return split_points.count_below(df, key, SLICE).withColumn(
        SLICE, 2 * index + is_split_point
    )


def is_single_value_slice() -> Column:
    """Return whether the row's slice holds a single sort key and may therefore be large."""
    return col(SLICE) % 2 == 1


def aggregate_preceding(
    df: DataFrame,
    order_by: Sequence[str],
    aggregators: dict[str, Aggregator],
    *,
    descending: bool = False,
    skip_ties: bool = False,
) -> DataFrame:
    """Add one column per aggregator, computed over all preceding rows when sorted by `order_by`.

    The order of tied rows is undefined, so a row's result may include any or none of its ties. Set
    `skip_ties` to always exclude them; this requires `order_by` to be a single integer column.

    `df` is scanned several times, so materialize it first if it is expensive to compute.
    """
    sliced_df = with_slices(df, order_by)

    totals_df = sliced_df.groupBy(SLICE).agg(
        *(
            agg.unordered(_key(order_by), descending).alias(name)
            for name, agg in aggregators.items()
        )
    )
    # One row per slice, so MAX_SPLIT_POINTS bounds both this window and the broadcast below.
    preceding_slices = Window.orderBy(_sort_order(SLICE, descending))
    preceding_slices = preceding_slices.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = {
        f"_carried_{name}": agg.in_order(named(name)).over(preceding_slices)
        for name, agg in aggregators.items()
    }
    prefix_df = totals_df.withColumns(prefix_cols).select(
        SLICE, *map(named, prefix_cols)
    )

    preceding_rows = Window.partitionBy(SLICE, _SALT).orderBy(
        *(_sort_order(name, descending) for name in order_by)
    )
    frame = preceding_rows.rangeBetween if skip_ties else preceding_rows.rowsBetween
    preceding_rows = frame(Window.unboundedPreceding, -1)
    result_cols = {
        name: agg.combine(
            named(prefix_col), agg.in_order(agg.value).over(preceding_rows)
        )
        for (name, agg), prefix_col in zip(aggregators.items(), prefix_cols)
    }
    # Ties need not share a window, so salt single-value slices by input partition to avoid skew.
    salt = when(is_single_value_slice(), spark_partition_id())
    return (
        sliced_df.join(broadcast(prefix_df), SLICE, "left")
        .withColumn(_SALT, salt)
        .withColumns(result_cols)
        .drop(SLICE, _SALT, *prefix_cols)
    )


def _key(order_by: Sequence[str]) -> Column:
    """Build the sort key as a struct, so comparisons match sort order even for null fields."""
    return struct(*map(named, order_by))


def _sort_order(name: str, descending: bool) -> Column:
    return named(name).desc() if descending else named(name).asc()
