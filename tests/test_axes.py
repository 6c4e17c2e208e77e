"""Test parsing, formatting, comparing and shifting offsets."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark import Bounds, DefinitionError, OffsetRange
from tidemark.offsets.axes import get_axis_for_type, find_field

BYTE = get_axis_for_type(ByteType())
LONG = get_axis_for_type(LongType())
FLOAT = get_axis_for_type(FloatType())
DOUBLE = get_axis_for_type(DoubleType())
DECIMAL = get_axis_for_type(DecimalType(38, 21))
CENTS = get_axis_for_type(DecimalType(4, 2))
DATE = get_axis_for_type(DateType())
INSTANT = get_axis_for_type(TimestampType())
EXACT_AXES = [
    BYTE,
    LONG,
    DECIMAL,
    CENTS,
    DATE,
    INSTANT,
    get_axis_for_type(TimestampNTZType()),
]


@given(st.sampled_from(EXACT_AXES), st.data())
def test_exact_positions_round_trip_through_strings_and_python_values(axis, data):
    position = data.draw(st.integers(axis.lowest, axis.highest))
    assert axis.parse(axis.format(position)) == position
    assert axis.position_of(axis.value_at(position)) == position


@given(st.floats(width=32, allow_nan=False, allow_infinity=False))
def test_floats_round_trip_through_strings(value):
    assert FLOAT.rounded(FLOAT.parse(FLOAT.format(FLOAT.position_of(value)))) == value


@pytest.mark.parametrize(
    ("axis", "smaller", "larger"),
    [
        (LONG, "9", "10"),
        (BYTE, "-128", "+127"),
        (DOUBLE, "9.5", "1e1"),
        (DECIMAL, "1.000000000000000000001", "1.000000000000000000002"),
        (DATE, "1969-12-31", "2025-03-01"),
        (INSTANT, "2025-03-01 00:00:00.09", "2025-03-01 00:00:00.1"),
    ],
)
def test_offsets_compare_by_value_not_lexicographically(axis, smaller, larger):
    assert axis.parse(smaller) < axis.parse(larger)


@pytest.mark.parametrize(
    ("axis", "start", "span", "end"),
    [
        (LONG, "9007199254740993", "2", "9007199254740995"),
        (DOUBLE, "1.1", "0.1", "1.2000000000000002"),
        (DOUBLE, "1.0", ".5", "1.5"),
        (DOUBLE, "1.0", "1e-1", "1.1"),
        (CENTS, "1.00", "0.001", "1.01"),
        (CENTS, "1.00", ".25e1", "3.50"),
        (DATE, "2025-03-01", "p1w", "2025-03-08"),
        (INSTANT, "2025-03-01 00:00:00", "p3dt6h", "2025-03-04 06:00:00.0"),
        (DATE, "2023-01-31", "P1M", "2023-02-28"),
        (DATE, "2024-02-29", "P1Y1W1D", "2025-03-08"),
        (DATE, "2025-03-01", "P0Y0M1D", "2025-03-02"),
        (INSTANT, "2025-03-09 00:00:00", "P1DT0H0M0.0S", "2025-03-10 00:00:00.0"),
        (INSTANT, "2025-03-01 00:00:00", "PT25H1M0.5S", "2025-03-02 01:01:00.5"),
    ],
)
def test_shift_returns_exact_offset(axis, start, span, end):
    assert axis.format(axis.shift(axis.parse(start), axis.parse_span(span))) == end


def test_shift_past_type_range_does_not_wrap_around():
    assert not BYTE.holds(BYTE.shift(127, 10))
    assert not DATE.holds(DATE.shift(DATE.highest, DATE.parse_span("P1M")))
    assert not DATE.holds(DATE.shift(DATE.lowest, -DATE.parse_span("P1M")))


def test_rejects_step_below_float_precision():
    with pytest.raises(DefinitionError, match="too small"):
        DOUBLE.shift(1e30, 0.1)


@pytest.mark.parametrize(
    ("axis", "texts"),
    [
        (LONG, ["0", "-1", "1.5", "1e3", "", " 1", "P1D"]),
        (DOUBLE, ["0.000", "-0.5", "0e5", "1e999", "1,5"]),
        (DATE, ["P", "P0D", "-P1D", "PT24H", "1"]),
        (INSTANT, ["PT0S", "P1M", "P1W", "P1DT", "1 day"]),
    ],
)
def test_rejects_invalid_spans(axis, texts):
    for text in texts:
        with pytest.raises(DefinitionError, match="must be a positive"):
            axis.parse_span(text)


@pytest.mark.parametrize("data_type", [StringType(), BooleanType(), BinaryType()])
def test_rejects_unsupported_offset_types(data_type):
    with pytest.raises(DefinitionError, match=data_type.simpleString()):
        get_axis_for_type(data_type)


def test_find_field_prefers_case_sensitive_match():
    schema = StructType().add("Cycle", ShortType()).add("cycle", StringType())
    assert [find_field(schema, name).name for name in ("cycle", "CYCLE")] == [
        "cycle",
        "Cycle",
    ]


@given(
    st.none() | st.integers(-50, 50),
    st.integers(0, 60),
    st.integers(-60, 120),
    st.integers(1, 9),
)
def test_range_split_covers_each_offset_exactly_once(
    low, width, min_offset, num_splits
):
    full_range = OffsetRange(low, (low or 0) + width)
    subranges = full_range.split(LONG, num_splits, min_offset)
    assert len(subranges) <= num_splits
    for offset in range(-70, 130):
        point = Bounds(offset, offset)
        assert sum(
            subrange.overlaps(LONG, point) for subrange in subranges
        ) == full_range.overlaps(LONG, point)
