"""Profile candidate offset columns and find gaps in their values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tidemark.functions.basics import named
from tidemark.functions.offsets import (
    from_position,
    position_type,
    to_position,
    valid_offset_or_null,
)
from tidemark.offsets.axes import Axis, get_column_axis
from tidemark.operators.ordered import (
    SLICE,
    Max,
    aggregate_preceding,
    is_single_value_slice,
    with_slices,
)


def assess_offset_columns(
    df: DataFrame, columns: Sequence[str], commit_col: str
) -> DataFrame:
    """Return one row of data loss risk metrics per candidate offset column.

    `n_null` counts rows without a valid offset. `n_behind` and `n_tied` count rows whose offset is
    below or equal to the previously committed maximum, respectively. `largest_tie` is the most
    rows that share one offset, all of which must fit in a single batch.
    """
    monotonicity_df = _measure_monotonicity(df, columns, commit_col)
    return (
        monotonicity_df.join(_count_ties(df, columns), "offset_column", "left")
        .fillna(0)
        .select(
            "offset_column", "n_null", "n_distinct", "largest_tie", "n_behind", "n_tied"
        )
    )


def _count_ties(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct values and ties in one scan by unpivoting to one field per position type."""
    axes = {column: get_column_axis(df.schema, column) for column in columns}
    fields = {
        dtype: f"_value_{i}"
        for i, dtype in enumerate(map(position_type, axes.values()))
    }

    def build_entry(column: str, axis: Axis) -> Column:
        position = to_position(valid_offset_or_null(named(column), axis), axis)
        values = (
            (position if dtype == position_type(axis) else lit(None).cast(dtype)).alias(
                name
            )
            for dtype, name in fields.items()
        )
        entry = struct(lit(column).alias("offset_column"), *values)
        return when(position.isNotNull(), entry)

    unpivoted_df = df.select(inline(array(*starmap(build_entry, axes.items()))))
    per_column = (
        unpivoted_df.groupBy(*unpivoted_df.columns).count().groupBy("offset_column")
    )
    return per_column.agg(
        F.count("*").alias("n_distinct"), F.max("count").alias("largest_tie")
    )


def _measure_monotonicity(
    df: DataFrame, columns: Sequence[str], commit_col: str
) -> DataFrame:
    commit_order = to_position(
        named(commit_col), get_column_axis(df.schema, commit_col)
    )
    offsets_df = df.select(
        commit_order.alias("_committed"),
        *(
            valid_offset_or_null(
                named(column), get_column_axis(df.schema, column)
            ).alias(column)
            for column in columns
        ),
    )
    watermarks = {
        f"_mark_{index}": Max(named(column)) for index, column in enumerate(columns)
    }
    metrics = [
        struct(
            lit(column).alias("offset_column"),
            count_if(named(column).isNull()).alias("n_null"),
            count_if(named(column) < col(watermark)).alias("n_behind"),
            count_if(named(column) == col(watermark)).alias("n_tied"),
        )
        for column, watermark in zip(columns, watermarks)
    ]
    watermarks_df = aggregate_preceding(
        offsets_df, ["_committed"], watermarks, skip_ties=True
    )
    return watermarks_df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def find_widest_gaps(df: DataFrame, column: str, count: int) -> DataFrame:
    """Find the `count` widest gaps between consecutive offsets, breaking ties by start offset.

    Returns `gap_rank`, `gap_start`, `gap_end` and the `width` in the column's smallest unit.
    """
    axis = get_column_axis(df.schema, column)
    positions_df = df.select(
        to_position(valid_offset_or_null(named(column), axis), axis).alias("end")
    ).dropna()
    sliced_df = with_slices(positions_df, ["end"])
    start, end = col("start"), col("end")
    slice_window = Window.partitionBy(SLICE).orderBy(end)
    within_slice_df = sliced_df.filter(~is_single_value_slice()).select(
        lag(end).over(slice_window), end
    )
    # The unpartitioned window is safe because its input has only one row per slice.
    bounds_df = sliced_df.groupBy(SLICE).agg(
        F.min(end).alias("first"), F.max(end).alias("last")
    )
    cross_slice_df = bounds_df.select(lag("last").over(Window.orderBy(SLICE)), "first")
    top_gaps_df = (
        within_slice_df.union(cross_slice_df)
        .toDF("start", "end")
        .filter(start < end)
        .select((start - end).alias("narrowness"), start, end)
        .orderBy("narrowness", "start")
        .limit(count)
        .agg(sort_array(collect_list(struct("*"))).alias("gaps"))
    )
    return top_gaps_df.select(posexplode("gaps").alias("index", "gap")).select(
        (col("index") + 1).alias("gap_rank"),
        from_position(col("gap.start"), axis).alias("gap_start"),
        from_position(col("gap.end"), axis).alias("gap_end"),
        (-col("gap.narrowness")).alias("width"),
    )
