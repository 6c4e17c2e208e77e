"""Parse and validate stream options."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructField, StructType

from tidemark.errors import DefinitionError
from tidemark.offsets.axes import Axis, Span, find_field
from tidemark.offsets.cursor import CursorConfig
from tidemark.offsets.syntax import EARLIEST, LATEST

# Source options. Exactly one of the first three is required.
PATH = "path"
TABLE = "dbtable"
QUERY = "query"
URL = "url"
JDBC_CLASS = "driver"
FORMAT = "format"
COLUMNS = "columns"
WHERE = "where"

# Set by a TableStream to reuse the relation it has already opened.
SHARED_RELATION = "lentRelation"

# Incremental read options.
OFFSET_COLUMN = "offsetColumn"
STARTING_OFFSET = "startingOffset"
START_AFTER = "startAfter"
FIRST_BATCH = "firstBatch"
RANGE = "maxTriggerOffsetRange"
SAFETY_LAG = "safetyLag"
LOOKBACK = "lookback"

# Parallel read options.
NUM_PARTITIONS = "numPartitions"
FETCH_SIZE = "fetchsize"
JDBC_PARTITIONING = ("partitionColumn", "lowerBound", "upperBound")

CURSOR_OPTIONS = (
    *(OFFSET_COLUMN, STARTING_OFFSET, START_AFTER, FIRST_BATCH),
    *(RANGE, SAFETY_LAG, LOOKBACK),
)
_RESERVED_OPTIONS = (
    *(PATH, TABLE, QUERY, FORMAT, COLUMNS, WHERE),
    *CURSOR_OPTIONS,
    *(NUM_PARTITIONS, *JDBC_PARTITIONING),
)

DEFAULT_PARTITIONS = 8
DEFAULT_FETCH_SIZE = 10_000


class TableOptions:
    """Case-insensitive table options. Unknown options are passed to the underlying reader."""

    def __init__(self, options: Mapping[str, object]):
        self._given = {
            name.lower(): (name, str(value))
            for name, value in options.items()
            if value is not None
        }
        count = self.get(NUM_PARTITIONS, str(DEFAULT_PARTITIONS))
        if not count.isdecimal() or int(count) == 0:
            raise DefinitionError(
                f"{NUM_PARTITIONS} must be a positive integer, not {count!r}"
            )
        self.partitions = int(count)
        self.fetch_size = self.get(FETCH_SIZE, str(DEFAULT_FETCH_SIZE))

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return an option's value, or `default` if it is not set."""
        return self._given.get(name.lower(), (name, default))[1]

    def as_dict(self, **updates: object) -> dict[str, object]:
        """Return all options with their original casing and with `updates` applied."""
        updated = {name.lower() for name in updates}
        return (
            dict(option for key, option in self._given.items() if key not in updated)
            | updates
        )

    def for_reader(self) -> dict[str, str]:
        """Return the pass-through options, such as the database URL, credentials and fetch size."""
        reserved = {name.lower() for name in _RESERVED_OPTIONS}
        return dict(
            option for key, option in self._given.items() if key not in reserved
        )

    def relation(self) -> tuple[str, str]:
        """Return the name and value of the option that sets the source: path, table or query."""
        sources = [
            (name, self.get(name)) for name in (PATH, TABLE, QUERY) if self.get(name)
        ]
        if len(sources) != 1:
            raise DefinitionError(
                f"a stream needs exactly one of {PATH}, {TABLE} and {QUERY}"
            )
        return sources[0]

    def from_clause(self) -> str:
        """Build the FROM clause body for the table or query, including any `where` filter."""
        source_type, table_or_query = self.relation()
        source = (
            f"({table_or_query}) followed_query"
            if source_type == QUERY
            else table_or_query
        )
        condition = self.get(WHERE)
        return (
            f"(SELECT * FROM {source} WHERE {condition}) followed_rows"
            if condition
            else source
        )

    def jdbc_partitioning(self) -> dict[str, str]:
        """Return Spark's options for partitioning a JDBC read by another column, if set.

        These handle skew on a single offset value, whose rows cannot be split by offset range.
        """
        partitioning = {
            name: self.get(name) for name in JDBC_PARTITIONING if self.get(name)
        }
        return (
            {**partitioning, NUM_PARTITIONS: str(self.partitions)}
            if partitioning
            else {}
        )


class StreamOptions(TableOptions):
    """Table options plus the settings for reading the table incrementally."""

    def __init__(self, options: Mapping[str, object]):
        super().__init__(options)
        if self.get(OFFSET_COLUMN) is None:
            raise DefinitionError(f"a stream needs the option {OFFSET_COLUMN}")

    def offset_field(self, schema: StructType) -> StructField:
        """Return the schema field for the offset column."""
        return find_field(schema, self.get(OFFSET_COLUMN))

    def stream_schema(
        self, source: StructType, declared: StructType | None = None
    ) -> StructType:
        """Resolve the output schema: the declared schema, the `columns` option, or all columns.

        A declared schema may omit source columns, but cannot add columns or change their types.
        """
        if declared is None:
            columns = self.get(COLUMNS)
            names = (
                [name.strip() for name in columns.split(",")]
                if columns
                else source.names
            )
            declared = StructType(
                [find_field(source, name) for name in dict.fromkeys(names)]
            )
        for field in declared:
            expected = field.dataType.simpleString()
            actual = find_field(source, field.name).dataType.simpleString()
            if expected != actual:
                raise DefinitionError(
                    f"{field.name} is declared as {expected} but is {actual}"
                )
        return StructType(
            [StructField(field.name, field.dataType) for field in declared]
        )

    def pace(self, axis: Axis) -> CursorConfig:
        """Parse the start offset, range, safety lag and lookback using the offset column's type."""
        start = self.get(STARTING_OFFSET)
        start_after = self.get(START_AFTER)
        if start is not None and start_after is not None:
            raise DefinitionError(
                f"give either {STARTING_OFFSET} or {START_AFTER}, not both"
            )
        if start_after is not None:
            start = axis.parse(start_after)
        elif start is None:
            start = EARLIEST
        elif start not in (EARLIEST, LATEST):
            start = axis.parse(start)
        step, lag, lookback = (
            self._span(name, axis) for name in (RANGE, SAFETY_LAG, LOOKBACK)
        )
        first_batch = self.get(FIRST_BATCH, "0")
        if not first_batch.isdecimal():
            raise DefinitionError(
                f"{FIRST_BATCH} must be a whole number, not {first_batch!r}"
            )
        return CursorConfig(
            start, start_after is None, step, lag, lookback, int(first_batch)
        )

    def _span(self, name: str, axis: Axis) -> Span | None:
        value = self.get(name)
        return None if value is None else axis.parse_span(value)
