"""Bounds, ranges and batches on an offset axis, and checkpoint serialization of batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import TypeVar

from tidemark.errors import DefinitionError
from tidemark.offsets.axes import Axis, FloatingAxis, Position

Part = TypeVar("Part")


@dataclass(frozen=True)
class Bounds:
    """The minimum and maximum valid offsets of a table. Undefined if it has no valid offsets."""

    oldest: Position
    newest: Position

    @classmethod
    def parse(cls, axis: Axis, oldest: str | None, newest: str | None) -> Bounds | None:
        """Parse bounds from strings, normalizing equal floats to the same position."""
        if oldest is None or newest is None:
            return None
        values = (axis.value_at(axis.parse(text)) for text in (oldest, newest))
        return cls(*map(axis.position_of, values))

    @classmethod
    def around(cls, parts: Iterable[Bounds | None]) -> Bounds | None:
        """Merge the bounds of a table's parts into bounds for the whole table."""
        non_empty = [bounds for bounds in parts if bounds]
        if not non_empty:
            return None
        return cls(
            min(part.oldest for part in non_empty),
            max(part.newest for part in non_empty),
        )


@dataclass(frozen=True)
class OffsetRange:
    """The offset interval `(low, high]`, unbounded below if `low` is None."""

    low: Position | None
    high: Position

    @classmethod
    def parse(
        cls, axis: Axis, low: str | None, high: str, closed: bool = False
    ) -> OffsetRange:
        """Parse a range from strings. If `closed` is set, the lower bound is inclusive."""
        start = None if low is None else axis.parse(low)
        if closed and start is not None:
            start = axis.just_below(start)
        return cls(start, axis.parse(high))

    def limits(self, axis: Axis) -> dict[str, Position]:
        """Return the range's predicates as a mapping of SQL comparison operator to position."""
        if self.low is not None:
            return {">": self.low, "<=": self.high}
        finite_limit = {">=": axis.lowest} if isinstance(axis, FloatingAxis) else {}
        return {**finite_limit, "<=": self.high}

    def overlaps(self, axis: Axis, bounds: Bounds) -> bool:
        """Return whether this range overlaps `bounds`."""
        upper = min(axis.rounded(self.high), axis.rounded(bounds.newest))
        above_low = self.low is None or upper > axis.rounded(self.low)
        return above_low and upper >= axis.rounded(bounds.oldest)

    def touched(self, axis: Axis, parts: Mapping[Part, Bounds | None]) -> list[Part]:
        """Return the parts of a table whose bounds overlap this range."""
        return [
            part
            for part, bounds in parts.items()
            if bounds and self.overlaps(axis, bounds)
        ]

    def split(self, axis: Axis, num_splits: int, oldest: Position) -> list[OffsetRange]:
        """Split this range into at most `num_splits` contiguous, equal-width ranges.

        Widths are measured from `oldest` if the range starts below the table's minimum offset.
        """
        start = oldest if self.low is None else max(self.low, oldest)
        low = axis.rounded(start)
        high = axis.rounded(self.high)
        split_points = {
            axis.cut(low, high, index, num_splits) for index in range(1, num_splits)
        }
        boundaries = [
            self.low,
            *sorted(p for p in split_points if low < p < high),
            self.high,
        ]
        return [OffsetRange(*pair) for pair in pairwise(boundaries)]


@dataclass(frozen=True)
class Batch:
    """A numbered offset range in a stream.

    `previous_end` differs from the range's lower bound only when a lookback applies. `floor` is the
    stream's exclusive starting bound, which no lookback may cross. `mark` holds the batch's log
    entry and identifies its checkpoint, so a sink that stores it can distinguish a replay from an
    unrelated batch.
    """

    number: int
    range: OffsetRange
    previous_end: Position | None = None
    floor: Position | None = None
    mark: dict | None = field(default=None, compare=False)

    @property
    def end(self) -> Position:
        """The stream's position after this batch is committed."""
        return self.range.high


def encode_offset(column: str, axis: Axis, batch: Batch | None) -> dict:
    """Serialize a batch as a Spark offset log entry. `batch` is None before the first batch.

    The entry stores the full range, so a replay depends on neither the options nor the table.
    """
    entry = {"column": column, "type": axis.name}
    if batch is None:
        return entry
    positions = {
        "floor": batch.floor,
        "previous": batch.previous_end,
        "low": batch.range.low,
        "end": batch.end,
    }
    formatted = {
        key: axis.format(value) for key, value in positions.items() if value is not None
    }
    return {**entry, "batch": batch.number, **formatted}


def decode_offset(column: str, axis: Axis, entry: dict) -> Batch | None:
    """Deserialize a log entry, rejecting offsets of another column or type as incomparable."""
    if (entry["column"].lower(), entry["type"]) != (column.lower(), axis.name):
        raise DefinitionError(
            f"the checkpoint follows {entry['column']} ({entry['type']}), "
            f"so it cannot go on by {column} ({axis.name})"
        )
    if "batch" not in entry:
        return None
    floor, previous, low, end = (
        axis.parse(entry[key]) if key in entry else None
        for key in ("floor", "previous", "low", "end")
    )
    return Batch(entry["batch"], OffsetRange(low, end), previous, floor, entry)
