"""Offset tracking and batch planning for streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from tidemark.errors import DataLossError
from tidemark.offsets.axes import Axis, Position, Span
from tidemark.offsets.ranges import Batch, Bounds, OffsetRange
from tidemark.offsets.syntax import EARLIEST, LATEST


@dataclass(frozen=True)
class CursorConfig:
    """Starting offset and batching options for a stream.

    start: `earliest`, `latest` or a position, which is inclusive if `start_included` is set.
    step: the maximum span of new offsets per batch.
    lag: how far the stream stays behind the latest offset, to allow for late commits.
    lookback: the span of already processed offsets that each batch rereads.
    first_number: the number of the first batch.
    """

    start: str | Position = EARLIEST
    start_included: bool = True
    step: Span | None = None
    lag: Span | None = None
    lookback: Span | None = None
    first_number: int = 0

    def reach(self, axis: Axis, bounds: Bounds) -> Position:
        """Return the maximum end offset of a batch: the source's latest offset minus any lag."""
        return (
            bounds.newest if self.lag is None else axis.shift(bounds.newest, -self.lag)
        )

    def outruns(self, axis: Axis, end: Position, bounds: Bounds | None) -> bool:
        """Return whether `bounds` need a refresh to avoid truncating the batch after `end`."""
        if bounds is None or self.step is None:
            return True
        return axis.rounded(axis.shift(end, self.step)) > axis.rounded(
            self.reach(axis, bounds)
        )


class Cursor:
    """Tracks a stream's current offset during one run.

    `get_bounds` queries the source's offset bounds. The result is cached and refreshed only when
    the next batch would exceed the latest known offset, so a long catch-up needs only one query.
    """

    def __init__(
        self, axis: Axis, config: CursorConfig, get_bounds: Callable[[], Bounds | None]
    ):
        self.axis = axis
        self.pace = config
        self.last: Batch | None = None
        self._measure = get_bounds
        self._bounds: Bounds | None = None
        self._has_history = False
        self._owes_lookback = config.lookback is not None

    def resume(self, batch: Batch | None) -> None:
        """Restore the position logged by an earlier trigger or run."""
        self.last = batch
        self._has_history = True

    def deliver(self, batch: Batch) -> None:
        """Advance past the batch currently being read.

        A batch logged by an earlier run is first checked against the source's bounds, because
        committing a partial replay would lose rows.
        """
        if self._bounds is None:
            self._bounds = self._measure()
            self._require_no_loss(batch.end, "logged")
        self.resume(batch)
        self._owes_lookback = False

    def propose(self) -> Batch | None:
        """Return the next batch without advancing, or None if there is nothing to read."""
        if self.last is None or self.pace.outruns(
            self.axis, self.last.end, self._bounds
        ):
            self._bounds = self._measure()
        if self.last is not None:
            self._require_no_loss(self.last.end, "committed")
        if self._bounds is None:
            return None
        max_end = self.pace.reach(self.axis, self._bounds)
        return (
            self._after(self.last, max_end)
            if self.last
            else self._first(self._bounds, max_end)
        )

    def _first(self, bounds: Bounds, max_end: Position) -> Batch | None:
        start = self.pace.start
        batch_id = self.pace.first_number
        # If the stream has already polled an empty table, there are no pre-existing rows to skip.
        if start == LATEST and not self._has_history:
            return Batch(
                batch_id, OffsetRange(bounds.newest, bounds.newest), floor=bounds.newest
            )
        if start in (EARLIEST, LATEST):
            origin, floor = bounds.oldest, None
        else:
            origin = start
            floor = self.axis.just_below(start) if self.pace.start_included else start
        if not self._lies_above(max_end, floor):
            return None
        return Batch(
            batch_id, OffsetRange(floor, self._end_from(origin, max_end)), floor=floor
        )

    def _after(self, previous: Batch, max_end: Position) -> Batch | None:
        has_new_offsets = self._lies_above(max_end, previous.end)
        if not has_new_offsets and not self._owes_lookback:
            return None
        low = previous.end
        if self.pace.lookback is not None:
            low = self.axis.shift(previous.end, -self.pace.lookback)
            low = low if self._lies_above(low, previous.floor) else previous.floor
        end = self._end_from(previous.end, max_end) if has_new_offsets else previous.end
        return Batch(
            previous.number + 1, OffsetRange(low, end), previous.end, previous.floor
        )

    def _end_from(self, origin: Position, max_end: Position) -> Position:
        if self.pace.step is None:
            return max_end
        end = self.axis.shift(origin, self.pace.step)
        return end if self._lies_above(max_end, end) else max_end

    def _lies_above(self, position: Position, bound: Position | None) -> bool:
        if bound is None:
            return self.axis.holds(position)
        return self.axis.rounded(position) > self.axis.rounded(bound)

    def _require_no_loss(self, end: Position, state: str) -> None:
        formatted_end = self.axis.format(end)
        if self._bounds is None:
            raise DataLossError(
                f"no offset is left in the source, but the stream has {state} up to {formatted_end}"
            )
        if self._lies_above(end, self._bounds.newest):
            raise DataLossError(
                f"the source's newest offset {self.axis.format(self._bounds.newest)} "
                f"is below the {state} end {formatted_end}"
            )
