"""Tests that offset column expressions match the Python axis classes used by a single stream."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tests.support import create_df
from tidemark import DefinitionError
from tidemark.functions.offset_text import (
    NON_DECIMAL_AXES,
    compare_offsets,
    format_offset,
    parse_offset,
    parse_sort_key,
)
from tidemark.functions.offsets import from_position, position_type, to_position
from tidemark.offsets.axes import FloatingAxis, get_axis_for_type
from tidemark.session import temporary_settings

DECIMALS = [
    get_axis_for_type(DecimalType(*precision_scale))
    for precision_scale in ((22, 21), (38, 21), (38, 38), (5, 0))
]
AXES = [*NON_DECIMAL_AXES, *DECIMALS]

# Synthetic offset strings, both valid and deliberately malformed.
TEXTS = [
    *(
        "0",
        "-0",
        "+7",
        "007",
        "127",
        "128",
        "-32769",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *("3.5", "3.50", ".5", "5.", "2.75E0", "1e39"),
    *("9." + "9" * 21, "9." + "9" * 22, "1." + "0" * 30),
    *(
        "NaN",
        "Infinity",
        "1e999",
        "",
        " 1",
        "1\n",
        "1,440",
        "4.2.1",
        "1d",
        "0x1",
        "null",
        "٣",
        ".",
    ),
    *("2025-03-09", "2025-02-30", "2025-3-9", "2025-03", "0000-01-01", "1582-10-10"),
    *("2025-03-09 02:30:00", "2025-03-09 02:30:00.1234567", "1969-12-31 23:59:59.5"),
    *(
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:00Z",
        "2025-03-14 09:",
    ),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(request, spark):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def position_or_none(axis, text):
    try:
        return axis.rounded(axis.parse(text))
    except DefinitionError:
        return None


@pytest.mark.parametrize("axis", AXES, ids=lambda axis: axis.name)
def test_parse_offset_matches_axis_parse(any_mode, axis):
    df = create_df(
        any_mode, "text string, type string", [(text, axis.name) for text in TEXTS]
    )
    parsed_df = df.select(
        "text",
        to_position(parse_offset(col("text"), axis), axis),
        parse_sort_key(col("text"), col("type")).isNotNull(),
    )
    for text, position, has_sort_key in parsed_df.collect():
        assert position == position_or_none(axis, text), text
        assert has_sort_key == (position is not None), text


@pytest.mark.parametrize(
    "axis",
    [axis for axis in AXES if not isinstance(axis, FloatingAxis)],
    ids=lambda axis: axis.name,
)
def test_format_offset_matches_axis_format(any_mode, axis):
    rng = random.Random(1)
    positions = [axis.lowest, -1, 0, 1, axis.highest]
    positions += [rng.randint(axis.lowest, axis.highest) for _ in range(50)]
    df = create_df(
        any_mode, f"position {position_type(axis)}", [(value,) for value in positions]
    )
    offset = from_position(col("position"), axis)
    actual = df.select(format_offset(offset, axis), to_position(offset, axis)).collect()
    assert list(map(tuple, actual)) == [
        (axis.format(value), value) for value in positions
    ]


def compare(spark, pairs):
    df = create_df(spark, "a string, a_type string, b string, b_type string", pairs)
    return [
        row[0] for row in df.select(compare_offsets(*map(col, df.columns))).collect()
    ]


def test_offsets_compare_by_typed_value(spark):
    cases = [
        ("int", "10", "9", 1),
        ("float", "1.1", "1.10000001", 0),
        ("double", "1.1", "1.10000001", -1),
        ("double", "-0.0", "0", 0),
        ("decimal(4,2)", "3.50", "3.5", 0),
        ("decimal(4,2)", "-0.5", "-0.05", -1),
        ("date", "2025-03-01", "2025-03-02", -1),
        ("timestamp", "2025-03-01 00:00:00.000001", "2025-03-01 00:00:00", 1),
        ("tinyint", "1", "300", None),
        ("string", "a", "b", None),
    ]
    assert compare(spark, [(a, dtype, b, dtype) for dtype, a, b, _ in cases]) == [
        c[3] for c in cases
    ]


def test_comparing_offsets_of_different_types_raises(spark):
    with pytest.raises(
        PySparkException, match="cannot compare int offsets with float offsets"
    ):
        compare(spark, [("1", "int", "5.5", "float")])
