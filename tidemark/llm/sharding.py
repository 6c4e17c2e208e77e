"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

The minimum feasible capacity is found by binary search with a greedy check. Exact group sizes are
only needed at cut points, so the search runs on a histogram that Spark refines around them.
Treating the other bins as splittable gives a lower bound on the capacity. Once no cut splits a bin,
the plan is feasible for the actual groups and therefore optimal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named
from tidemark.llm.frames import store
from tidemark.operators.search import SortedValues
from tidemark.plans.outline import MAX_LISTED_ROWS, Histogram, build_exact_histogram

ROWS_PER_LANE = 100_000
_MIN_LANES, _MAX_LANES = 1 << 11, 1 << 20
_FULL_POSITION_RANGE = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard, and the last position in each shard except the final one."""

    capacity: int
    last_positions: list[int]


def text_bytes(text: Column) -> Column:
    """Return the UTF-8 byte length plus one separator byte. Null text has size 1."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Shard documents with `assign_shards`, ordered by text hash and sized by `text_bytes`.

    Identical texts go to the same shard, as do all null texts.
    """
    text = named(text_column)
    return assign_shards(
        docs, shards, xxhash64(text), text_bytes(text), named(id_column)
    )


def assign_shards(
    df: DataFrame, shards: int, position: Column, size: Column, row_id: Column
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, overwriting columns with the same names.

    Rows with the same integer `position` form a group, which is never split. Each shard holds
    consecutive groups; with fewer groups than shards, the last shards are empty. Null positions
    sort first, and sizes that are null or below 1 count as 1.

    `slot` is a contiguous, zero-based index within each shard, ordered by a hash of `row_id` and
    the position. Duplicate rows are all counted and get adjacent slots.
    """
    position = coalesce(position.cast("long"), lit(_FULL_POSITION_RANGE[0]))
    keyed = df.select(
        struct(*map(named, df.columns)).alias("row"),
        position.alias("position"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        xxhash64(row_id, position).alias("draw"),
    )
    keys = store(keyed.drop("row"), "shard-keys")
    boundaries = SortedValues.of_numbers(
        plan_shards(keys, shards).last_positions, LongType()
    )

    # Number rows within hash buckets (lanes) of each shard so that no task sorts an entire shard.
    num_lanes = min(max(keys.count() // ROWS_PER_LANE, _MIN_LANES), _MAX_LANES)
    lane = shiftright("draw", 64 - max(1, (num_lanes // shards).bit_length() - 1))

    def with_shard_and_lane(table: DataFrame) -> DataFrame:
        return boundaries.count_below(table, col("position"), "shard").withColumn(
            "lane", lane
        )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_sizes = with_shard_and_lane(keys).groupBy("shard", "lane").count()
    offsets = lane_sizes.select(
        "shard", "lane", (running_count - col("count")).alias("first")
    )
    rank = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw", "position")
    )
    data_cols = [
        name for name in df.columns if name.lower() not in ("size", "shard", "slot")
    ]
    return (
        with_shard_and_lane(keyed)
        .join(broadcast(offsets), ["shard", "lane"], "left")
        .select(
            *(col("row")[name].alias(name) for name in data_cols),
            "size",
            "shard",
            (col("first") + rank - 1).alias("slot"),
        )
    )


def plan_shards(
    keys: DataFrame, shards: int, listed_rows: int = MAX_LISTED_ROWS
) -> ShardPlan:
    """Compute the minimax partition of a materialized table of long `position` and positive `size`.

    Each cut is placed as close to an even split as the minimum capacity allows.
    """
    if shards < 1:
        raise DefinitionError(f"there must be at least one shard, not {shards}")

    def find_cuts(histogram: Histogram) -> Iterator[int]:
        return _find_balanced_cuts(
            histogram, shards, _find_min_capacity(histogram, shards)
        )

    histogram = build_exact_histogram(
        keys, *_FULL_POSITION_RANGE, find_cuts, listed_rows
    )
    last_positions = [histogram.before(cut).last for cut in find_cuts(histogram) if cut]
    return ShardPlan(_find_min_capacity(histogram, shards), last_positions)


def _find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Return the smallest capacity at which greedily filled shards hold all the data."""

    def is_feasible(capacity: int) -> bool:
        end = 0
        for _ in range(shards):
            end = histogram.cuts_around(end + capacity)[0]
        return end == histogram.total

    return bisect_left(
        range(histogram.total), True, lo=histogram.total // shards, key=is_feasible
    )


def _find_balanced_cuts(
    histogram: Histogram, shards: int, capacity: int
) -> Iterator[int]:
    """Yield cut points that balance the shards within `capacity`, which must be feasible."""
    # A backward greedy pass finds the earliest point for each cut that lets the remaining data fit.
    earliest = [histogram.total]
    for _ in range(shards - 1):
        earliest.append(histogram.cuts_around(earliest[-1] - capacity)[1])
    start = 0
    for remaining in range(shards, 1, -1):
        target = start + (histogram.total - start + remaining - 1) // remaining
        below, above = histogram.cuts_around(target)
        nearest = below if below > start and target - below <= above - target else above
        latest = histogram.cuts_around(start + capacity)[0]
        start = min(max(nearest, earliest[remaining - 1]), latest)
        yield start
