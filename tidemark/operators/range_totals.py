"""Sum over many overlapping ranges using prefix sums, avoiding a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tidemark.functions.basics import truncating_divide
from tidemark.operators.ordered import Sum, aggregate_preceding
from tidemark.operators.search import SortedValues, count_below_in_array
from tidemark.storage import materialize

# Maximum number of distinct range bounds to broadcast in sorted blocks (tens of megabytes).
MAX_SHARED_ENDS = 1_000_000
ENDS_PER_BLOCK = 255


def sum_over_ranges(
    values_df: DataFrame, ranges_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over `low < value <= high` for every row of `ranges_df`.

    `values_df` must have a non-null `value` and measure columns of exact numeric types. Rows of
    `ranges_df` must be distinct, with non-null `low` and `high`. A reversed range sums to 0.
    """
    low, high = col("low"), col("high")
    signed_bounds = array(
        struct(low.alias("value"), lit(-1).alias("_sign")),
        struct(greatest(low, high).alias("value"), lit(1).alias("_sign")),
    )
    bounds_df = ranges_df.select(struct("*").alias("_range"), inline(signed_bounds))
    values_df, bounds_df = _bucketize_by_bounds(
        values_df, materialize(bounds_df, "range-ends")
    )
    sums_df = values_df.groupBy("value").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    # Value rows have a null sign, so they sort before equal bounds, making prefix sums inclusive.
    union_df = materialize(
        sums_df.unionByName(bounds_df, allowMissingColumns=True), "range-steps"
    )
    prefix_sums_df = aggregate_preceding(
        union_df,
        ["value", "_sign"],
        {f"_up_to_{name}": Sum(col(name)) for name in measures},
    )

    def sum_range(name: str) -> Column:
        prefix_sum = coalesce(f"_up_to_{name}", lit(0))
        return F.sum(when(col("_sign") > 0, prefix_sum).otherwise(-prefix_sum)).alias(
            name
        )

    totals_df = (
        prefix_sums_df.filter(col("_sign").isNotNull())
        .groupBy("_range")
        .agg(*map(sum_range, measures))
    )
    return totals_df.select("_range.*", *measures)


def _bucketize_by_bounds(
    values_df: DataFrame, bounds_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace each value with the number of bounds below it, so only a histogram is shuffled.

    If there are too many bounds to broadcast, the inputs are returned unchanged and every distinct
    value is shuffled.
    """
    distinct_bounds_df = bounds_df.select("value").distinct()
    # The bounds are materialized, so counting them is cheap and usually avoids the distinct count.
    if (
        bounds_df.count() > MAX_SHARED_ENDS
        and distinct_bounds_df.count() > MAX_SHARED_ENDS
    ):
        return values_df, bounds_df
    rank = row_number().over(Window.orderBy("value")) - 1
    blocks_df = materialize(
        distinct_bounds_df.withColumn("_block", truncating_divide(rank, ENDS_PER_BLOCK))
        .groupBy("_block")
        .agg(sort_array(collect_list("value")).alias("_ends")),
        "range-blocks",
    )
    block_maxima = SortedValues.collect(
        blocks_df.select(array_max("_ends").alias("last"))
    )

    def bucketize(df: DataFrame) -> DataFrame:
        value = col("value")
        # The join drops values above the largest bound, which are outside every range anyway.
        joined_df = block_maxima.count_below(df, value, "_block").join(
            broadcast(blocks_df), "_block"
        )
        ranked_df = count_below_in_array(
            joined_df, value, "_ends", ENDS_PER_BLOCK, "value"
        )
        return ranked_df.withColumn(
            "value", col("_block") * ENDS_PER_BLOCK + value
        ).drop("_block")

    return bucketize(values_df), bucketize(bounds_df)
