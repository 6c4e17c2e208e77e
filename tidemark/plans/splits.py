"""Partition a table or a batch across parallel readers."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tidemark.functions.basics import (
    literal_table,
    named,
    number_array,
    truncating_divide,
)
from tidemark.functions.offsets import (
    WIDE_INTEGER,
    exact_divide,
    select_exact_type,
    from_position,
    position_type,
    to_position,
    valid_offset_or_null,
)
from tidemark.offsets.axes import get_column_axis, get_exact_column_axis
from tidemark.operators.ordered import Sum, aggregate_preceding
from tidemark.operators.range_totals import sum_over_ranges
from tidemark.plans.windows import WINDOW_NO, count_per_bucket, measure_grid
from tidemark.storage import materialize

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

_MAX_EXACT_DOUBLE = 2**53


def plan_parallel_reads(
    df: DataFrame, column: str, step: str, pieces: int
) -> DataFrame:
    """Split each window into `pieces` equal-width partitions, like a database read, and count rows.

    Uneven counts indicate skewed offsets, where a few connections would do most of the work.
    """
    axis = get_exact_column_axis(df.schema, column)
    grid = measure_grid(df, column, step)
    offset = named(column)
    window_no = col(WINDOW_NO)
    piece_no = col("piece_no")
    exact_type = select_exact_type(grid.width * pieces)
    start = grid.edge(window_no)
    width = (grid.edge(window_no + 1) - start).cast(exact_type)

    # Split i is at floor(i * width / pieces), so this finds the last split strictly below the row.
    distance = (to_position(offset, axis) - start).cast(exact_type)
    last_split = exact_divide(distance * pieces - 1, width, exact_type)
    piece_index = when(distance > 0, last_split).otherwise(0)
    windowed_df = grid.covered(df, column)
    counts_df = count_per_bucket(
        windowed_df, window_no * pieces + piece_index, grid.count * pieces, "slot"
    )

    def get_bound(index: Column) -> Column:
        scaled = width.cast(WIDE_INTEGER) * index
        return from_position(start + (scaled - scaled % pieces) / pieces, axis)

    return counts_df.select(
        truncating_divide(col("slot"), pieces).alias(WINDOW_NO),
        (col("slot") % pieces).cast("int").alias("piece_no"),
        "n",
    ).select(
        window_no,
        piece_no,
        get_bound(piece_no).alias("lo"),
        get_bound(piece_no + 1).alias("hi"),
        "n",
    )


def choose_split_points(df: DataFrame, column: str, readers: int) -> DataFrame:
    """Return the `split_no` and `split_point` offsets that roughly balance rows across readers."""
    offset = valid_offset_or_null(named(column), get_column_axis(df.schema, column))
    quantiles_df = df.agg(_quantiles(offset, readers).alias("points"))
    splits_df = quantiles_df.select(
        posexplode("points").alias("split_no", "split_point")
    )
    return splits_df.filter(col("split_no").between(1, readers - 1))


def bisect_ranges(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Bisect the offset range until each part holds at most `1 / parts` of the rows or one value.

    Returns `lo`, `hi`, `depth` and `n` for each non-empty leaf range `(lo, hi]`.

    Takes two scans regardless of depth. The first computes quantiles dense enough that any range
    over budget contains two, which identifies every range that may need splitting. The second
    counts the rows in both halves of all candidates at once, and these exact counts determine
    which ranges are split.
    """
    axis = get_exact_column_axis(df.schema, column)
    values_df = df.filter(named(column).isNotNull()).select(
        to_position(named(column), axis).alias("value"), lit(1).alias("n")
    )
    row_count, min_value, max_value, quantiles = values_df.agg(
        count("*"), F.min("value"), F.max("value"), _quantiles(col("value"), 4 * parts)
    ).first()
    budget = -(-row_count // parts)
    low, high = (int(min_value) - 1, int(max_value)) if row_count else (0, 0)
    if max(-low, high) > _MAX_EXACT_DOUBLE:
        quantiles = _sample_every_nth_value(values_df, max(1, budget // 2))

    # Sibling ranges are keyed by depth and their parent's lower bound; the root is its own parent.
    tree = [
        (low, high, 0, low),
        *_bisect_range(low, high, 1, sorted(map(int, quantiles or ()))),
    ]
    bound_type = position_type(axis)
    schema = f"low {bound_type}, high {bound_type}, depth int, parent {bound_type}"
    counts_df = sum_over_ranges(
        values_df, literal_table(df.sparkSession, tree, schema), ["n"]
    )
    n = col("n")
    is_parent_split = F.sum(n).over(Window.partitionBy("depth", "parent")) > budget
    is_leaf = (n <= budget) | (col("high") - 1 == col("low"))
    return (
        counts_df.withColumn("is_reached", (col("depth") == 0) | is_parent_split)
        .filter(col("is_reached") & is_leaf & (n > 0))
        .select(
            from_position(col("low"), axis).alias("lo"),
            from_position(col("high"), axis).alias("hi"),
            "depth",
            "n",
        )
    )


def _quantiles(value: Column, intervals: int) -> Column:
    """Return `intervals + 1` quantiles from 0 to 1, each with rank error under half an interval."""
    fractions = number_array(
        [index / intervals for index in range(intervals + 1)], "double"
    )
    return percentile_approx(value, fractions, max(QUANTILE_ACCURACY, 3 * intervals))


def _sample_every_nth_value(values_df: DataFrame, stride: int) -> list:
    """Sample by exact rank, for values that a quantile sketch would round to double precision."""
    counts_df = materialize(
        values_df.groupBy("value").agg(F.sum("n").alias("n")), "ties"
    )
    ranked_df = aggregate_preceding(counts_df, ["value"], {"before": Sum(col("n"))})
    rank = coalesce("before", lit(0))
    repeats = truncating_divide(rank + col("n"), stride) - truncating_divide(
        rank, stride
    )
    sampled_df = ranked_df.select(
        explode(array_repeat("value", repeats.cast("int"))).alias("value")
    )
    return sampled_df.agg(collect_list("value")).first()[0]


def _bisect_range(
    low: int, high: int, depth: int, quantiles: list[int]
) -> Iterator[tuple]:
    if (
        high - low > 1
        and bisect_right(quantiles, high) - bisect_right(quantiles, low) >= 2
    ):
        middle = low + (high - low) // 2
        for half in ((low, middle), (middle, high)):
            yield (*half, depth, low)
            yield from _bisect_range(*half, depth + 1, quantiles)
