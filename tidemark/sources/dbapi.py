"""Read offset ranges from a database table or query over DB-API.

Offset bounds are computed in the database. Each task opens its own connection and fetches one
partition of the batch's range, passing the endpoints as bind parameters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.errors import DefinitionError
from tidemark.offsets.axes import FloatingAxis, Position, get_axis_for_type
from tidemark.offsets.ranges import Bounds, OffsetRange
from tidemark.plans.outline import HistogramBin
from tidemark.sources.dialects import MODULE_OPTION, PARAMETER_PLACEHOLDER, get_dialect
from tidemark.sources.options import JDBC_PARTITIONING, StreamOptions
from tidemark.sources.pieces import build_bucket_count_sql, split_by_row_count

# A SQL predicate and its bind parameters.
SqlFragment = tuple[str, list]


def resolve_database_schema(
    options: StreamOptions, declared_schema: StructType | None
) -> StructType:
    """Return the schema reported by the database, falling back to the declared schema."""
    schema = get_dialect(options).schema(options.from_clause()) or declared_schema
    if schema is None:
        raise DefinitionError(
            f"a stream that names its {MODULE_OPTION} needs a declared schema"
        )
    return schema


class DatabaseScan:
    """Queries a table's offset bounds, splits ranges into partitions, and reads each partition."""

    def __init__(self, options: StreamOptions, schema: StructType):
        offset_field = options.offset_field(schema)
        self._options = options
        self._dialect = get_dialect(options)
        self._relation = options.from_clause()
        self._offset = self._dialect.quoted(offset_field.name)
        self._axis = get_axis_for_type(offset_field.dataType)
        self._schema = to_arrow_schema(schema)
        self._offset_type = self._schema.field(offset_field.name).type
        self._oldest: Position | None = None

    def bounds(self, passed: Position | None = None) -> Bounds | None:
        """Query the MIN and MAX offsets, or only MAX once the stream has made progress.

        Each aggregate runs as a separate query because some databases won't use an index otherwise.
        """
        predicate, params = self._usable()
        positions = []
        for aggregate in ("MIN", "MAX") if passed is None else ("MAX",):
            query = f"SELECT {aggregate}({self._offset}) FROM {self._relation} WHERE {predicate}"
            value = self._dialect.fetch_bound(query, params, self._offset_type)
            if value is None:
                return None
            positions.append(self._axis.position_of(value))
        if passed is None:
            self._oldest = positions[0]
        return Bounds(positions[0], positions[-1])

    def pieces(self, wanted: OffsetRange | None) -> list[SqlFragment]:
        """Return one predicate per connection for the range, or for invalid offsets if it is None."""
        if wanted is None:
            predicate, params = self._usable()
            predicate = f"({self._offset} IS NULL OR NOT ({predicate}))"
        elif self._options.jdbc_partitioning():
            predicate, params = self._within(wanted)
        else:
            start = next(
                pos
                for pos in (self._oldest, wanted.low, wanted.high)
                if pos is not None
            )
            subranges = split_by_row_count(
                wanted, start, self._axis, self._options, self._count
            )
            return list(map(self._within, subranges))
        return [
            (" AND ".join([predicate, *stride]), params) for stride in self._strides()
        ]

    def read(self, partition: SqlFragment) -> Iterator[pa.RecordBatch]:
        """Fetch the rows of one partition. Runs on an executor."""
        predicate, params = partition
        columns = ", ".join(map(self._dialect.quoted, self._schema.names))
        query = f"SELECT {columns} FROM {self._relation} WHERE {predicate}"
        return self._dialect.fetch(query, params, self._schema)

    def _within(self, wanted: OffsetRange) -> SqlFragment:
        limits = wanted.limits(self._axis)
        predicate = " AND ".join(
            f"{self._offset} {op} {PARAMETER_PLACEHOLDER}" for op in limits
        )
        return predicate, list(map(self._axis.value_at, limits.values()))

    def _usable(self) -> SqlFragment:
        if isinstance(self._axis, FloatingAxis):
            return self._within(OffsetRange(None, self._axis.highest))
        return f"{self._offset} IS NOT NULL", []

    def _strides(self) -> Iterator[list[str]]:
        """Yield predicates that partition all rows by the integer `partitionColumn`, if set."""
        column, low, high = map(self._options.get, JDBC_PARTITIONING)
        num_partitions = self._options.partitions if column else 1
        boundaries = {
            int(low) + (int(high) - int(low)) * i // num_partitions
            for i in range(1, num_partitions)
        }
        for start, stop in pairwise([None, *sorted(boundaries), None]):
            name = column and self._dialect.quoted(column)
            predicates = {
                f"{name} >= {start}": start,
                f"({name} < {stop} OR {name} IS NULL)": stop,
            }
            yield [
                predicate
                for predicate, bound in predicates.items()
                if bound is not None
            ]

    def _count(
        self, wanted: OffsetRange, boundaries: Sequence[Position]
    ) -> Iterator[HistogramBin]:
        predicate, params = self._within(wanted)
        source_sql = f"{self._relation} WHERE {predicate}"
        query = build_bucket_count_sql(
            self._offset, source_sql, [PARAMETER_PLACEHOLDER] * len(boundaries)
        )
        schema = pa.schema(
            {"low": self._offset_type, "high": self._offset_type, "n": pa.int64()}
        )
        for batch in self._dialect.fetch(
            query, [*map(self._axis.value_at, boundaries), *params], schema
        ):
            for *bin_bounds, row_count in zip(*batch.to_pydict().values()):
                yield HistogramBin(*map(self._axis.position_of, bin_bounds), row_count)
