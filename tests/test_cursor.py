"""Test the cursor's batch planning without a Spark session."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import ByteType, FloatType

from tidemark import Batch, Bounds, DataLossError, DefinitionError, OffsetRange
from tidemark.offsets.axes import get_axis_for_type
from tidemark.offsets.cursor import Cursor, CursorConfig
from tidemark.offsets.ranges import decode_offset, encode_offset

AXIS = get_axis_for_type(ByteType())


class FakeSource:
    """An in-memory offset source that counts bounds lookups."""

    def __init__(self, *offsets):
        self.offsets = list(offsets)
        self.lookups = 0

    def bounds(self):
        self.lookups += 1
        return Bounds(min(self.offsets), max(self.offsets)) if self.offsets else None

    def cursor(self, **options):
        return Cursor(AXIS, CursorConfig(**options), self.bounds)


def drain(cursor):
    ranges = []
    while batch := cursor.propose():
        cursor.deliver(batch)
        ranges.append((batch.range.low, batch.end))
    return ranges


@pytest.mark.parametrize(
    ("pace", "ranges"),
    [
        ({}, [(None, 20)]),
        ({"step": 8}, [(None, 9), (9, 17), (17, 20)]),
        ({"start": 5, "step": 10}, [(4, 15), (15, 20)]),
        ({"start": 5, "start_included": False, "step": 10}, [(5, 15), (15, 20)]),
        ({"start": 20}, [(19, 20)]),
        ({"start": 20, "start_included": False}, []),
        ({"start": -128}, [(None, 20)]),
        ({"start": "latest"}, [(20, 20)]),
        ({"lag": 5, "step": 8}, [(None, 9), (9, 15)]),
        ({"lag": 200}, []),
        ({"lookback": 3, "step": 10}, [(None, 11), (8, 20)]),
        ({"lookback": 300, "step": 10}, [(None, 11), (None, 20)]),
        ({"lookback": 30, "step": 10, "start": 5}, [(4, 15), (4, 20)]),
    ],
)
def test_batch_ranges_for_static_source(pace, ranges):
    assert drain(FakeSource(1, 20).cursor(**pace)) == ranges


@given(
    st.lists(st.integers(-128, 127), min_size=1),
    st.just("earliest") | st.integers(-128, 127),
    st.none() | st.integers(1, 300),
)
def test_each_offset_from_start_is_in_exactly_one_batch(offsets, start, step):
    ranges = drain(FakeSource(*offsets).cursor(start=start, step=step))
    for offset in offsets:
        matching_ends = [
            high
            for low, high in ranges
            if (low is None or low < offset) and offset <= high
        ]
        assert len(matching_ends) == (start == "earliest" or offset >= start)


def test_refreshes_bounds_only_near_cached_max_offset():
    source = FakeSource(0, 100)
    cursor = source.cursor(step=10)
    for _ in range(10):
        cursor.deliver(cursor.propose())
    assert source.lookups == 1
    source.offsets.append(104)
    assert drain(cursor) == [(100, 104)]


def test_start_above_max_offset_waits_and_skips_lower_offsets():
    source = FakeSource(1, 5)
    cursor = source.cursor(start=10)
    assert drain(cursor) == []
    source.offsets += [7, 12]
    assert drain(cursor) == [(9, 12)]


def test_start_latest_reads_first_rows_of_initially_empty_source():
    source = FakeSource()
    cursor = source.cursor(start="latest")
    cursor.resume(cursor.propose())
    source.offsets += [3, 4]
    assert drain(cursor) == [(None, 4)]


def test_applies_lookback_once_per_run_even_without_new_offsets():
    cursor = FakeSource(1, 20).cursor(lookback=5)
    cursor.resume(Batch(0, OffsetRange(None, 20)))
    assert drain(cursor) == [(15, 20)]


@pytest.mark.parametrize("step", [None, 5])
@pytest.mark.parametrize(
    ("left", "message"),
    [([1, 19], "19 is below the committed end 20"), ([], "no offset is left")],
)
def test_raises_data_loss_error_when_latest_rows_are_deleted(step, left, message):
    source = FakeSource(1, 20)
    cursor = source.cursor(step=step)
    drain(cursor)
    source.offsets = left
    with pytest.raises(DataLossError, match=message):
        cursor.propose()


@pytest.mark.parametrize(
    "batch", [None, Batch(0, OffsetRange(None, 0)), Batch(4, OffsetRange(0, 9), 3, -1)]
)
def test_batch_round_trips_through_checkpoint(batch):
    offset_json = json.dumps(encode_offset("id", AXIS, batch))
    assert decode_offset("ID", AXIS, json.loads(offset_json)) == batch


@pytest.mark.parametrize(
    ("column", "axis"), [("other", AXIS), ("id", get_axis_for_type(FloatType()))]
)
def test_rejects_checkpoint_with_mismatched_column_or_type(column, axis):
    with pytest.raises(DefinitionError, match="checkpoint follows id"):
        decode_offset(column, axis, encode_offset("id", AXIS, None))
