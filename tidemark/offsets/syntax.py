"""Keywords and regex patterns for offsets and spans in options and checkpoints.

The patterns behave the same in Python and Spark, so any value that passes the bulk definition audit
is also accepted by an individual stream. Each must match the full string; input is not trimmed.
"""

# Keywords of the startingOffset option.
EARLIEST = "earliest"
LATEST = "latest"

# Offset values.
INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
FLOATING = DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"

# Spans along the offset axis: numbers, ISO 8601 periods and ISO 8601 durations.
WHOLE_SPAN = r"[0-9]+"
FRACTIONAL_SPAN = r"[0-9]+(?:\.[0-9]+)?"
PERIOD = r"P(?:([0-9]+)Y)?(?:([0-9]+)M)?(?:([0-9]+)W)?(?:([0-9]+)D)?"
DURATION = r"P(?:([0-9]+)D)?(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?"

# Streams also ignore case in spans and accept a leading plus, a bare decimal point or an exponent.
LENIENT_WHOLE_SPAN = r"\+?[0-9]+"
LENIENT_FRACTIONAL_SPAN = r"\+?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:E[+-]?[0-9]{1,3})?"

# Strict spans are unsigned, so a span is positive if and only if it contains a nonzero digit.
NONZERO_DIGIT = r"[1-9]"
