"""Choose batch sizes by comparing candidate range widths or by applying a row budget."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from tidemark.errors import DefinitionError
from tidemark.functions.basics import literal_table, named, truncating_divide
from tidemark.functions.offsets import from_position, position_type, to_position
from tidemark.offsets.axes import get_exact_column_axis
from tidemark.offsets.ranges import Bounds
from tidemark.plans.bounds import measure_bounds
from tidemark.plans.outline import Histogram, build_exact_histogram
from tidemark.plans.windows import WINDOW_NO, FixedWidthGrid


def compare_ranges(df: DataFrame, column: str, steps: Sequence[str]) -> DataFrame:
    """Return the batch count, empty batch count and largest batch for each candidate range width.

    `range_ticks` is the width in the column's smallest unit. Rows are counted once, in windows
    sized to the greatest common divisor of the candidates, and those counts are rolled up.
    """
    axis = get_exact_column_axis(df.schema, column)
    widths = list(dict.fromkeys(axis.parse_span(step) for step in steps))
    if not all(isinstance(width, int) for width in widths):
        raise DefinitionError(
            "months differ in length, so plan each such range by itself"
        )
    bounds = measure_bounds(df, column)
    grain = math.gcd(*widths)
    counts_df = (
        FixedWidthGrid(axis, bounds, grain)
        .covered(df, column)
        .groupBy(WINDOW_NO)
        .count()
    )
    batch_assignments = [
        struct(
            lit(width).cast("bigint").alias("range_ticks"),
            lit(FixedWidthGrid(axis, bounds, width).count)
            .cast("bigint")
            .alias("n_batches"),
            truncating_divide(col(WINDOW_NO), width // grain).alias("batch_no"),
        )
        for width in widths
    ]
    batches_df = (
        counts_df.select(inline(array(*batch_assignments)), "count")
        .groupBy("range_ticks", "n_batches", "batch_no")
        .agg(F.sum("count").alias("n"))
    )
    return batches_df.groupBy("range_ticks", "n_batches").agg(
        (col("n_batches") - count("*")).alias("n_empty"),
        F.max("n").alias("max_rows"),
        max_by("batch_no", struct("n", -col("batch_no"))).alias("fullest_batch_no"),
    )


def plan_by_row_budget(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Plan windows in offset order with up to `1 / parts` of the rows each, keeping ties together.

    Returns at most `2 * parts` rows of `window_no`, `first`, `last`, `n` and `over_budget`. Each
    window starts where the previous one ends, so the boundaries are computed from a histogram of
    the column that is exact at each boundary.
    """
    axis = get_exact_column_axis(df.schema, column)
    bounds = measure_bounds(df, column) or Bounds(0, 0)
    positions_df = df.select(
        to_position(named(column), axis).alias("position"), lit(1).alias("size")
    )
    histogram = build_exact_histogram(
        positions_df,
        bounds.oldest,
        bounds.newest,
        partial(_iter_window_end_counts, parts=parts),
    )
    windows = [
        (
            window_no,
            histogram.before(start + 1).first,
            histogram.before(end).last,
            end - start,
        )
        for window_no, (start, end) in enumerate(
            pairwise([0, *_iter_window_end_counts(histogram, parts)])
        )
    ]
    bound_type = position_type(axis)
    schema = f"{WINDOW_NO} bigint, first {bound_type}, last {bound_type}, n bigint"
    return literal_table(df.sparkSession, windows, schema).select(
        WINDOW_NO,
        from_position(col("first"), axis).alias("first"),
        from_position(col("last"), axis).alias("last"),
        "n",
        (col("n") > -(-histogram.total // parts)).alias("over_budget"),
    )


def _iter_window_end_counts(outline: Histogram, parts: int) -> Iterator[int]:
    """Yield the cumulative row count at each window end; an over-budget value is its own window."""
    budget, end = -(-outline.total // parts), 0
    while end < outline.total:
        lower_split, upper_split = outline.cuts_around(end + budget)
        yield (end := lower_split if lower_split > end else upper_split)
