"""Split an ordered table at exact cumulative totals, without sorting or collecting it.

A histogram holds ordered bins of values with their total sizes. Splits are planned as if a bin
with multiple values could be split anywhere. Only the bins that contain a split point are then
refined, and once every split point is on a bin boundary, the plan is exact for the underlying data.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tidemark.functions.basics import number_array
from tidemark.offsets.axes import Position
from tidemark.operators.search import SortedValues

# A bin with at most this many rows is refined into one bin per value, so a split point can move
# within it without another job. The histogram thus scales with the split count, not the table size.
MAX_LISTED_ROWS = 1024
_MAX_PARTS = 1024


class HistogramBin(NamedTuple):
    """An inclusive value range `[first, last]` and its total size."""

    first: Position
    last: Position
    size: int


class Histogram:
    """Sorted bins. A point between or within bins is identified by the total size before it."""

    def __init__(self, bins: Iterable[HistogramBin]):
        self.stretches = sorted(bins)
        self.borders = list(
            accumulate((bin_.size for bin_ in self.stretches), initial=0)
        )
        self.total = self.borders[-1]

    def before(self, point: int) -> HistogramBin:
        """Return the bin that contains or ends at `point`, which must be positive."""
        return self.stretches[bisect_left(self.borders, point) - 1]

    def borders_around(self, point: int) -> tuple[int, int]:
        """Return the nearest bin boundaries at or below and at or above `point`."""
        point = min(max(point, 0), self.total)
        edges = self.borders
        return edges[bisect_right(edges, point) - 1], edges[bisect_left(edges, point)]

    def cuts_around(self, point: int) -> tuple[int, int]:
        """Return the nearest points at or below and at or above that split no single-value bin."""
        lower, upper = self.borders_around(point)
        if lower < upper and self.before(point).first < self.before(point).last:
            return point, point
        return lower, upper

    def divided_by(self, points: Iterable[int]) -> set[HistogramBin]:
        """Return the bins that strictly contain any of the given points."""
        return {
            self.before(point)
            for point in points
            if point not in self.borders_around(point)
        }


def build_exact_histogram(
    df: DataFrame,
    min_position: int,
    max_position: int,
    plan_splits: Callable[[Histogram], Iterable[int]],
    max_listed_rows: int = MAX_LISTED_ROWS,
) -> Histogram:
    """Build a histogram in which every point `plan_splits` gets from `cuts_around` is a boundary.

    `df` must have an integer-valued `position` from `min_position` to `max_position`, and a
    positive `size`. It is scanned several times, so materialize it first if it is expensive.
    """

    def get_sub_bin_width(bin_: HistogramBin, row_count: int) -> int:
        num_sub_bins = min(4 * row_count // max_listed_rows, _MAX_PARTS)
        return (
            1
            if row_count <= max_listed_rows
            else max(1, (bin_.last - bin_.first) // num_sub_bins)
        )

    row_counts = {
        HistogramBin(min_position, max_position, 0): max_listed_rows * _MAX_PARTS
    }
    bins_to_refine = set(row_counts)
    while bins_to_refine:
        widths = {
            bin_: get_sub_bin_width(bin_, row_counts.pop(bin_))
            for bin_ in sorted(bins_to_refine)
        }
        row_counts |= _measure(df, widths)
        histogram = Histogram(row_counts)
        bins_to_refine = histogram.divided_by(plan_splits(histogram))
    return histogram


def _measure(
    df: DataFrame, widths: Mapping[HistogramBin, int]
) -> dict[HistogramBin, int]:
    """Subdivide each bin by its given width and return the row count of each non-empty sub-bin."""
    position = col("position")
    number_type = df.schema["position"].dataType

    def lookup_by_bin(values: Iterable[int]) -> Column:
        return get(number_array(values, number_type.simpleString()), col("stretch"))

    sub_bins_df = (
        SortedValues.of_numbers([bin_.last for bin_ in widths], number_type)
        .count_below(df, position, "stretch")
        .filter(position >= lookup_by_bin(bin_.first for bin_ in widths))
        .groupBy(
            "stretch",
            (position - position % lookup_by_bin(widths.values())).alias("part"),
        )
        .agg(F.min(position), F.max(position), F.sum("size"), F.count("*"))
        .drop("stretch", "part")
    )
    return {
        HistogramBin(*map(int, fields)): count
        for *fields, count in sub_bins_df.collect()
    }
