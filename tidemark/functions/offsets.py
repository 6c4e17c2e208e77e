"""Convert offset columns to and from numeric positions, and build offset range predicates.

Nothing here depends on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    format_number,
    lit,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
    when,
)

from tidemark.functions.basics import truncating_divide
from tidemark.offsets.axes import (
    MICROS_PER_SECOND,
    Axis,
    DateAxis,
    DecimalAxis,
    FloatingAxis,
    Position,
    TimestampAxis,
)
from tidemark.offsets.ranges import OffsetRange

WIDE_INTEGER = "decimal(38,0)"

# Spark keeps six decimal places in any product, which leaves 32 integer digits.
_MAX_EXACT_PRODUCT_DIGITS = 32


def position_type(axis: Axis) -> str:
    """Return the Spark type used for positions on an axis."""
    if isinstance(axis, FloatingAxis):
        return "double"
    return WIDE_INTEGER if isinstance(axis, DecimalAxis) else "bigint"


def select_exact_type(max_magnitude: int) -> str:
    """Return the fastest Spark type that exactly represents integers up to `max_magnitude`."""
    return "bigint" if max_magnitude < 2**63 else WIDE_INTEGER


def exact_divide(dividend: Column, divisor: Column, number_type: str) -> Column:
    """Integer-divide two non-negative values of a type returned by `select_exact_type`."""
    if number_type != WIDE_INTEGER:
        return truncating_divide(dividend, divisor)
    # For decimals `/` is several times faster than `div`, but it rounds and may be one too high.
    lower_bound = (dividend / divisor).try_cast("bigint") - 1
    return lower_bound + (lower_bound * divisor <= dividend - divisor).cast("bigint")


def to_position(offset: Column, axis: Axis) -> Column:
    """Convert an offset to a numeric position. The conversion is lossless and order-preserving."""
    if isinstance(axis, TimestampAxis):
        if axis.is_instant:
            return unix_micros(offset)
        seconds = (offset - _ntz_epoch()).cast("decimal(19,6)")
        return (seconds * MICROS_PER_SECOND).cast("bigint")
    if isinstance(axis, DateAxis):
        offset = unix_date(offset)
    elif isinstance(axis, DecimalAxis):
        if axis.data_type.precision <= _MAX_EXACT_PRODUCT_DIGITS:
            offset = offset * lit(Decimal(10**axis.scale))
        else:
            offset = translate(format_plain_decimal(offset, axis.scale), ".", "")
    return offset.cast(position_type(axis))


def from_position(position: Column, axis: Axis) -> Column:
    """Convert a numeric position back to the offset column's type."""
    if isinstance(axis, TimestampAxis):
        micros = position.cast("bigint")
        return (
            timestamp_micros(micros)
            if axis.is_instant
            else micros_to_timestamp_ntz(micros)
        )
    if isinstance(axis, DateAxis):
        return date_from_unix_date(position.cast("int"))
    if isinstance(axis, DecimalAxis):
        position = concat(position.cast("string"), lit(f"E-{axis.scale}"))
    return position.cast(axis.name)


def offset_literal(position: Position, axis: Axis) -> Column:
    """Build a literal of the offset column's type, which allows predicate pushdown."""
    return from_position(
        lit(repr(axis.rounded(position))).cast(position_type(axis)), axis
    )


def is_valid_offset(offset: Column, axis: Axis) -> Column:
    """Return false for null, NaN and infinite offsets, which fall outside every range."""
    if isinstance(axis, FloatingAxis):
        bounds = offset_literal(axis.lowest, axis), offset_literal(axis.highest, axis)
        return offset.isNotNull() & offset.between(*bounds)
    return offset.isNotNull()


def valid_offset_or_null(offset: Column, axis: Axis) -> Column:
    """Replace NaN and infinite offsets with null."""
    if isinstance(axis, FloatingAxis):
        return when(F.abs(offset) <= axis.highest, offset)
    return offset


def in_range(offset: Column, axis: Axis, wanted: OffsetRange) -> Column:
    """Check whether the offset is in `(low, high]`."""
    within_upper_bound = offset <= offset_literal(wanted.high, axis)
    if wanted.low is None:
        return is_valid_offset(offset, axis) & within_upper_bound
    return (offset > offset_literal(wanted.low, axis)) & within_upper_bound


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", micros, _ntz_epoch())


def format_plain_decimal(value: Column, scale: int) -> Column:
    """Format a decimal at full scale, without the exponent a non-ANSI cast gives tiny values."""
    text = value.cast("string")
    return when(text.contains("E"), format_number(value, scale)).otherwise(text)


def _ntz_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
