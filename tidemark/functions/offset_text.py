"""Format and parse the offset strings stored in checkpoints, and compare them by value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    rpad,
    struct,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.basics import matches
from tidemark.functions.offsets import (
    WIDE_INTEGER,
    micros_to_timestamp_ntz,
    format_plain_decimal,
    position_type,
    to_position,
    valid_offset_or_null,
)
from tidemark.offsets import syntax
from tidemark.offsets.axes import Axis, DecimalAxis, TimestampAxis, get_axis_for_type

DECIMAL_TYPE_PATTERN = r"decimal\(([0-9]{1,2}), ?([0-9]{1,2})\)"

# All offset types except decimals, whose type names include a precision and scale.
NON_DECIMAL_AXES = tuple(
    get_axis_for_type(data_type())
    for data_type in (
        ByteType,
        ShortType,
        IntegerType,
        LongType,
        FloatType,
        DoubleType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
)

# Sort key fields by position type. Each offset populates only the field for its position type.
_KEY_FIELDS = {"bigint": "whole", "double": "real", WIDE_INTEGER: "wide"}


def format_offset(offset: Column, axis: Axis) -> Column:
    """Format an offset as a string that round-trips exactly; null for null, NaN and infinity."""
    if isinstance(axis, DecimalAxis):
        return format_plain_decimal(offset, axis.scale)
    if isinstance(axis, TimestampAxis):
        text = micros_to_timestamp_ntz(to_position(offset, axis)).cast("string")
        return concat(text, when(text.contains("."), "").otherwise(".0"))
    return valid_offset_or_null(offset, axis).cast("string")


def parse_offset(text: Column, axis: Axis) -> Column:
    """Parse an offset string; null if invalid. Stricter than a cast, which trims and coerces."""
    is_valid = matches(text, axis.value_pattern)
    if isinstance(axis, DecimalAxis):
        is_valid &= length(_fraction_digits(text)) <= axis.scale
    if isinstance(axis, TimestampAxis) and axis.is_instant:
        text = concat(text, lit("Z"))
    return when(is_valid, valid_offset_or_null(text.try_cast(axis.name), axis))


def parse_sort_key(text: Column, type_name: Column) -> Column:
    """Parse an offset string whose type varies by row into a sort key; null if invalid."""
    is_decimal = type_name.startswith("decimal") & matches(
        type_name, DECIMAL_TYPE_PATTERN
    )
    candidates = {WIDE_INTEGER: [when(is_decimal, _decimal_position(text, type_name))]}
    for axis in NON_DECIMAL_AXES:
        position = to_position(parse_offset(text, axis), axis)
        candidates.setdefault(position_type(axis), []).append(
            when(type_name == axis.name, position)
        )
    key = struct(
        *(
            coalesce(*candidates[dtype]).alias(name)
            for dtype, name in _KEY_FIELDS.items()
        )
    )
    null_key = struct(
        *(lit(None).cast(dtype).alias(name) for dtype, name in _KEY_FIELDS.items())
    )
    return nullif(key, null_key)


def compare_keys(left: Column, right: Column) -> Column:
    """Compare same-type sort keys: 1 (greater), 0 (equal), -1 (less); null if either is invalid."""

    def compare(first: Column, second: Column) -> Column:
        return (first > second).cast("int") - (first < second).cast("int")

    return coalesce(
        *(compare(left[name], right[name]) for name in _KEY_FIELDS.values())
    )


def compare_offsets(
    left: Column, left_type: Column, right: Column, right_type: Column
) -> Column:
    """Compare two offset strings by value, so that 10 > 9. A type mismatch fails the job."""
    error_message = format_string(
        "cannot compare %s offsets with %s offsets", left_type, right_type
    )
    return when(left_type != right_type, raise_error(error_message)).otherwise(
        compare_keys(parse_sort_key(left, left_type), parse_sort_key(right, right_type))
    )


def dispatch_by_type_name(
    type_name: Column, for_axis: Callable[[Axis], Column], for_decimals: Column
) -> Column:
    """Select an expression based on each row's offset type name; null for unsupported types."""
    case_expr = when(matches(type_name, DECIMAL_TYPE_PATTERN), for_decimals)
    for axis in NON_DECIMAL_AXES:
        case_expr = case_expr.when(type_name == axis.name, for_axis(axis))
    return case_expr


def _fraction_digits(text: Column) -> Column:
    return regexp_extract(text, r"\.([0-9]*[1-9])", 1)


def _decimal_position(text: Column, type_name: Column) -> Column:
    """Return the unscaled value, built from the digits because precision and scale vary by row."""
    precision, scale = (
        regexp_extract(type_name, DECIMAL_TYPE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    integer_part = regexp_extract(text, r"\A[+-]?0*([0-9]*)", 1)
    fraction = _fraction_digits(text)
    fits_type = (length(integer_part) <= precision - scale) & (
        length(fraction) <= scale
    )
    sign = when(text.startswith("-"), "-0").otherwise("0")
    digits = concat(sign, integer_part, rpad(fraction, scale, "0"))
    return when(
        matches(text, syntax.DECIMAL) & fits_type, digits.try_cast(WIDE_INTEGER)
    )
