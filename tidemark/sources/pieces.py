"""Partition a batch's offset range across database connections, balanced by actual row count."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from tidemark.offsets.axes import Axis, Position
from tidemark.offsets.ranges import Bounds, OffsetRange
from tidemark.plans.outline import Histogram, HistogramBin
from tidemark.sources.options import NUM_PARTITIONS, TableOptions

# Unless `numPartitions` is set, open at most one connection per this many rows, rounding up.
ROWS_PER_CONNECTION = 10_000

_BUCKETS_PER_SPLIT = 8
_SKEW_TOLERANCE = 0.2
_MAX_COUNT_QUERIES = 8

# Queries the min offset, max offset and row count of each bucket between the given split points.
BucketCounter = Callable[[OffsetRange, Sequence[Position]], Iterable[HistogramBin]]


def build_bucket_count_sql(offset_col: str, source: str, splits: Sequence[str]) -> str:
    """Build the single-scan query for a `BucketCounter`.

    `source` is the FROM clause body, and `splits` holds the split points as ascending SQL literals.
    """
    cases = " ".join(
        f"WHEN {offset_col} <= {split} THEN {i}" for i, split in enumerate(splits)
    )
    return (
        "SELECT MIN(place) AS lowest, MAX(place) AS highest, COUNT(*) AS n FROM "
        f"(SELECT {offset_col} AS place, CASE {cases} ELSE -1 END AS part FROM {source}) parts "
        "GROUP BY part"
    )


def split_by_row_count(
    wanted: OffsetRange,
    oldest: Position,
    axis: Axis,
    options: TableOptions,
    counter: BucketCounter,
) -> list[OffsetRange]:
    """Split `wanted` into contiguous ranges with roughly equal row counts.

    The database counts rows in equal-width buckets. If skew puts a split point in an oversized
    bucket, that bucket is subdivided and recounted. Rows with the same offset stay in one range.
    """
    if options.partitions == 1:
        return [wanted]
    buckets = wanted.split(axis, _BUCKETS_PER_SPLIT * options.partitions, oldest)
    for _ in range(_MAX_COUNT_QUERIES):
        histogram = Histogram(
            counter(wanted, sorted({bucket.high for bucket in buckets}))
        )
        max_ranges = histogram.total / (
            1 if options.get(NUM_PARTITIONS) else ROWS_PER_CONNECTION
        )
        num_ranges = min(options.partitions, math.ceil(max_ranges))
        target_ranks = [histogram.total * i // num_ranges for i in range(1, num_ranges)]
        split_bins = set(map(histogram.before, target_ranks))
        tolerance = _SKEW_TOLERANCE * histogram.total
        if all(
            first == last or size * num_ranges <= tolerance
            for first, last, size in split_bins
        ):
            break
        buckets = [
            bucket for bin_ in split_bins for bucket in _split_into_buckets(bin_, axis)
        ]
    split_ranks = {
        min(histogram.borders_around(rank), key=lambda x: abs(x - rank))
        for rank in target_ranks
    }
    end_offsets = {
        histogram.before(rank).last for rank in split_ranks - {0, histogram.total}
    }
    # A database with imprecise comparisons may return an offset outside the range.
    splits = sorted(
        end for end in end_offsets if wanted.overlaps(axis, Bounds(end, end))
    )
    return [
        OffsetRange(*bounds) for bounds in pairwise([wanted.low, *splits, wanted.high])
    ]


def _split_into_buckets(bin_: HistogramBin, axis: Axis) -> list[OffsetRange]:
    """Split a histogram bin into equal-width buckets, preceded by one for all lower offsets."""
    previous_offset = axis.just_below(bin_.first)
    start = bin_.first if previous_offset is None else previous_offset
    buckets = OffsetRange(start, bin_.last).split(axis, _BUCKETS_PER_SPLIT, start)
    return [OffsetRange(None, start), *buckets]
