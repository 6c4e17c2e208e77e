"""Parsing, formatting, comparison and arithmetic for offsets, with one axis per offset type.

A *position* is the numeric representation of an offset. Exact types count ticks (ones, units of
the last decimal place, days or microseconds) in arbitrary-precision integers, so arithmetic cannot
overflow or lose precision. Floating-point types use doubles.
"""

from __future__ import annotations

import calendar
import math
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from typing import Any

import numpy as np
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.errors import DefinitionError
from tidemark.offsets import syntax

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class CalendarSpan:
    """A calendar interval of months and days, whose length depends on the start date."""

    months: int
    days: int

    def __neg__(self) -> CalendarSpan:
        return CalendarSpan(-self.months, -self.days)


Position = int | float
Span = int | float | CalendarSpan


class Axis:
    """Base class for an offset type, whose values range from `lowest` to `highest`."""

    value_pattern: str
    span_pattern: str
    lenient_span_pattern: str | None = None
    span_description: str
    lowest: Position
    highest: Position

    def __init__(self, data_type: DataType):
        self.data_type = data_type
        self.name = data_type.simpleString()

    def parse(self, text: str) -> Position:
        """Parse an offset string into a position."""
        try:
            position = (
                self._read(text) if re.fullmatch(self.value_pattern, text) else None
            )
        except ValueError:
            position = None
        if position is None or not self.holds(position):
            raise DefinitionError(
                f"{text!r} is not a value of the offset type {self.name}"
            )
        return position

    def parse_span(self, text: str) -> Span:
        """Parse a positive span, rounding up to the type's resolution."""
        pattern = self.lenient_span_pattern or self.span_pattern
        match = re.fullmatch(pattern, text, re.IGNORECASE | re.ASCII)
        span = match and self._read_span(match)
        if not span or span == math.inf:
            raise DefinitionError(
                f"a span on {self.name} offsets must be a positive {self.span_description}, "
                f"not {text!r}"
            )
        return span

    def format(self, position: Position) -> str:
        """Format a position as a string that round-trips through `parse`."""
        return str(self.value_at(position))

    def holds(self, position: Position) -> bool:
        """Return whether the position is within the finite range of the column type."""
        return self.lowest <= self.rounded(position) <= self.highest

    def rounded(self, position: Position) -> Position:
        """Round a position to the column's precision. Use this when comparing positions."""
        return position

    def shift(self, position: Position, span: Span) -> Position:
        """Add a possibly negative span to a position. The result may be out of range."""
        return position + span

    def just_below(self, position: Position) -> Position | None:
        """Return the preceding position as an exclusive lower bound, or None at the minimum."""
        return position - 1 if position > self.lowest else None

    def cut(
        self, low: Position, high: Position, index: int, num_splits: int
    ) -> Position:
        """Return the split point `index / num_splits` of the way from `low` to `high`."""
        return low + (high - low) * index // num_splits

    def position_of(self, value: Any) -> Position:
        """Convert a Python value of the column's type to a position."""
        return value

    def value_at(self, position: Position) -> Any:
        """Convert a position to its Python value."""
        return position

    def _read(self, text: str) -> Position:
        raise NotImplementedError

    def _read_span(self, match: re.Match) -> Span:
        raise NotImplementedError


class IntegerAxis(Axis):
    """Axis for 8-, 16-, 32- and 64-bit integers."""

    value_pattern = syntax.INTEGER
    span_pattern = syntax.WHOLE_SPAN
    lenient_span_pattern = syntax.LENIENT_WHOLE_SPAN
    span_description = "whole number"

    def __init__(self, data_type: DataType):
        super().__init__(data_type)
        self.highest = 2 ** (INTEGER_BITS[self.name] - 1) - 1
        self.lowest = -self.highest - 1

    def _read(self, text: str) -> int:
        return int(text)

    def _read_span(self, match: re.Match) -> int:
        return int(match[0])


class DecimalAxis(Axis):
    """Axis for decimals, represented as unscaled integers."""

    value_pattern = syntax.DECIMAL
    span_pattern = syntax.FRACTIONAL_SPAN
    lenient_span_pattern = syntax.LENIENT_FRACTIONAL_SPAN
    span_description = "number"

    def __init__(self, data_type: DecimalType):
        super().__init__(data_type)
        self.scale = data_type.scale
        self.highest = 10**data_type.precision - 1
        self.lowest = -self.highest

    def format(self, position: int) -> str:
        return f"{self.value_at(position):f}"

    def position_of(self, value: Decimal) -> int:
        unscaled = Fraction(value) * 10**self.scale
        if unscaled.denominator != 1:
            raise ValueError(f"{value} has more than {self.scale} decimal places")
        return unscaled.numerator

    def value_at(self, position: int) -> Decimal:
        return Decimal(f"{position}E-{self.scale}")

    def _read(self, text: str) -> int:
        return self.position_of(Decimal(text))

    def _read_span(self, match: re.Match) -> int:
        return math.ceil(Fraction(match[0]) * 10**self.scale)


class FloatingAxis(Axis):
    """Axis for floats and doubles.

    Steps accumulate in double precision from the shortest decimal representation of the first
    offset, so a float 1.1 advances from 1.1 rather than 1.100000023. The sum is rounded to the
    column's type only when it is compared with row values.
    """

    value_pattern = syntax.FLOATING
    span_pattern = syntax.FRACTIONAL_SPAN
    lenient_span_pattern = syntax.LENIENT_FRACTIONAL_SPAN
    span_description = "number"

    def __init__(self, data_type: DataType):
        super().__init__(data_type)
        self._stored = np.float32 if isinstance(data_type, FloatType) else np.float64
        self.highest = float(np.finfo(self._stored).max)
        self.lowest = -self.highest

    def format(self, position: float) -> str:
        return repr(position)

    def rounded(self, position: float) -> float:
        with np.errstate(over="ignore"):
            return float(self._stored(position))

    def shift(self, position: float, span: float) -> float:
        if span > 0 and position + span == position:
            raise DefinitionError(
                f"a span of {span} is too small to move on from {position}"
            )
        return position + span

    def just_below(self, position: float) -> float | None:
        if self.rounded(position) <= self.lowest:
            return None
        return float(np.nextafter(self._stored(position), self._stored(-math.inf)))

    def cut(self, low: float, high: float, index: int, num_splits: int) -> float:
        fraction = index / num_splits
        return self.rounded(low * (1 - fraction) + high * fraction)

    def position_of(self, value: float) -> float:
        return float(str(self._stored(value)))

    def value_at(self, position: float) -> float:
        return self.rounded(position)

    def _read(self, text: str) -> float:
        return float(text)

    def _read_span(self, match: re.Match) -> float:
        return float(match[0])


class DateAxis(Axis):
    """Axis for dates, represented as days since the Unix epoch."""

    value_pattern = syntax.DATE
    span_pattern = syntax.PERIOD
    span_description = "ISO 8601 period such as P1D or P3M"
    lowest = (date.min - _EPOCH.date()).days
    highest = (date.max - _EPOCH.date()).days

    def shift(self, position: int, span: Span) -> int:
        """Add months first, clamping to the last day of the month, then add days."""
        if not isinstance(span, CalendarSpan):
            return position + span
        start = self.value_at(position)
        year, month_index = divmod(start.year * 12 + start.month - 1 + span.months, 12)
        if not date.min.year <= year <= date.max.year:
            return self.highest + 1 if span.months > 0 else self.lowest - 1
        day = min(start.day, calendar.monthrange(year, month_index + 1)[1])
        return self.position_of(date(year, month_index + 1, day)) + span.days

    def position_of(self, value: date) -> int:
        return (value - _EPOCH.date()).days

    def value_at(self, position: int) -> date:
        return _EPOCH.date() + timedelta(days=position)

    def _read(self, text: str) -> int:
        return self.position_of(date.fromisoformat(text))

    def _read_span(self, match: re.Match) -> Span:
        years, months, weeks, days = (int(part or 0) for part in match.groups())
        months = 12 * years + months
        days = 7 * weeks + days
        return CalendarSpan(months, days) if months else days


class TimestampAxis(Axis):
    """Axis for timestamps with or without a time zone, represented as epoch microseconds.

    Instants are always serialized in UTC, so checkpoints do not depend on the session time zone.
    """

    value_pattern = syntax.TIMESTAMP
    span_pattern = syntax.DURATION
    span_description = "ISO 8601 duration such as PT6H or P1DT12H"
    lowest = (datetime.min - _EPOCH) // _MICROSECOND
    highest = (datetime.max - _EPOCH) // _MICROSECOND

    def __init__(self, data_type: DataType):
        super().__init__(data_type)
        self.is_instant = isinstance(data_type, TimestampType)

    def format(self, position: int) -> str:
        text = (
            (_EPOCH + position * _MICROSECOND)
            .isoformat(" ", "microseconds")
            .rstrip("0")
        )
        return text + "0" if text.endswith(".") else text

    def position_of(self, value: datetime) -> int:
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return (value - _EPOCH) // _MICROSECOND

    def value_at(self, position: int) -> datetime:
        value = _EPOCH + position * _MICROSECOND
        return value.replace(tzinfo=timezone.utc) if self.is_instant else value

    def _read(self, text: str) -> int:
        whole, _, fraction = text.partition(".")
        return self.position_of(datetime.fromisoformat(whole)) + int(
            fraction.ljust(6, "0")[:6]
        )

    def _read_span(self, match: re.Match) -> int:
        days, hours, minutes, seconds = (Fraction(part or 0) for part in match.groups())
        return math.ceil(
            (((days * 24 + hours) * 60 + minutes) * 60 + seconds) * MICROS_PER_SECOND
        )


_AXIS_BY_TYPE = (
    (IntegralType, IntegerAxis),
    (DecimalType, DecimalAxis),
    ((FloatType, DoubleType), FloatingAxis),
    (DateType, DateAxis),
    ((TimestampType, TimestampNTZType), TimestampAxis),
)


def is_offset_type(data_type: DataType) -> bool:
    """Return whether a column of this type can be used as an offset column."""
    return any(isinstance(data_type, types) for types, _ in _AXIS_BY_TYPE)


def get_axis_for_type(data_type: DataType) -> Axis:
    """Return the axis for a numeric, date or timestamp type, or raise `DefinitionError`."""
    for types, axis_cls in _AXIS_BY_TYPE:
        if isinstance(data_type, types):
            return axis_cls(data_type)
    raise DefinitionError(
        f"an offset must be a number, a date or a timestamp, not {data_type.simpleString()}"
    )


def find_field(schema: StructType, name: str) -> StructField:
    """Return the field with this exact name, falling back to the first case-insensitive match."""
    matches = [field for field in schema if field.name.lower() == name.lower()]
    if not matches:
        raise DefinitionError(
            f"there is no column {name!r} among {', '.join(schema.names)}"
        )
    return next((field for field in matches if field.name == name), matches[0])


def get_column_axis(schema: StructType, column: str) -> Axis:
    """Return the axis for the given column."""
    return get_axis_for_type(find_field(schema, column).dataType)


def get_exact_column_axis(schema: StructType, column: str) -> Axis:
    """Return the column's axis for exact arithmetic, rejecting floating-point types."""
    axis = get_column_axis(schema, column)
    if isinstance(axis, FloatingAxis):
        raise DefinitionError(
            f"{column} is a {axis.name}, which cannot be divided exactly"
        )
    return axis


def parse_duration_micros(text: str) -> int:
    """A positive ISO 8601 duration in microseconds."""
    return TimestampAxis(TimestampType()).parse_span(text)
