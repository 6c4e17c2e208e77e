"""SQL dialects for databases accessed through a Python DB-API module."""

from __future__ import annotations

import importlib
import re
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from datetime import date, datetime, timedelta
from decimal import Decimal
from types import ModuleType
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.errors import DefinitionError
from tidemark.sources.options import FETCH_SIZE, JDBC_CLASS, URL, TableOptions

MODULE_OPTION = "pythonModule"

# Generic bind parameter placeholder, later replaced according to the module's paramstyle.
PARAMETER_PLACEHOLDER = "\0"

# File-based databases allow one writer at a time, so concurrent load tasks wait for the lock.
LOCK_WAIT_SECONDS = 3_600

# Reader options that are not forwarded to the module's connect function.
_NON_CONNECTION_OPTIONS = {URL, JDBC_CLASS, FETCH_SIZE, MODULE_OPTION.lower()}

# Maps SQL type names to Spark types. New tables use the last name listed for each type.
_SQL_TYPES = {
    "BOOLEAN": BooleanType(),
    "TINYINT": ByteType(),
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "REAL": FloatType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "DOUBLE PRECISION": DoubleType(),
    "CHAR": StringType(),
    "VARCHAR": StringType(),
    "TEXT": StringType(),
    "BLOB": BinaryType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampNTZType(),
    "TIMESTAMP WITH TIME ZONE": TimestampType(),
}
_SQL_NAMES = {data_type: name for name, data_type in _SQL_TYPES.items()}

# Maximum decimal precision that round-trips through a double.
_DOUBLE_DIGITS = 15


class Dialect:
    """Generic dialect for any module that provides `connect(address, user=..., password=..., ...)`.

    DB-API type codes are module-specific, so this dialect requires a declared stream schema.
    """

    types = _SQL_TYPES
    module_name: str | None = None
    # True if statements autocommit without an explicit BEGIN, contrary to the DB-API spec.
    needs_begin = False

    def __init__(self, options: TableOptions):
        self.address = options.get(URL).removeprefix("jdbc:")
        self.module_name = options.get(MODULE_OPTION, self.module_name)
        self.fetch_size = int(options.fetch_size)
        self.arguments = {
            key: value
            for key, value in options.for_reader().items()
            if key.lower() not in _NON_CONNECTION_OPTIONS
        }

    @property
    def module(self) -> ModuleType:
        """The DB-API module, imported lazily in the process that uses it."""
        return importlib.import_module(self.module_name)

    def connect(self, writable: bool = False) -> Any:
        """Open a new connection."""
        return self.module.connect(self.address, **self.arguments)

    def quoted(self, column: str) -> str:
        """Quote a column name, using backticks for MySQL and MariaDB and double quotes otherwise."""
        quote_char = (
            "`" if re.search("mysql|mariadb", self.module_name.lower()) else '"'
        )
        return quote_char + column.replace(quote_char, 2 * quote_char) + quote_char

    def parameter(self, value: Any) -> Any:
        """Convert a value to a bind parameter that the database stores and compares correctly."""
        return value

    def schema(self, relation: str) -> StructType | None:
        """Return the schema of a table or query, or None if it cannot be inferred."""
        return None

    def sql_type(self, data_type: DataType) -> str:
        """Return the SQL column type that can store every value of a Spark type."""
        if isinstance(data_type, DecimalType):
            return data_type.simpleString().upper()
        if data_type not in _SQL_NAMES:
            raise DefinitionError(
                f"no SQL type is known for {data_type.simpleString()}"
            )
        return _SQL_NAMES[data_type]

    def fetch(
        self, query: str, values: Sequence, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Run a query and yield Arrow batches of at most `fetch_size` rows."""
        for rows in self._raw_rows(query, values):
            columns = map(_to_arrow_array, zip(*rows), schema.types)
            yield pa.RecordBatch.from_arrays(list(columns), schema=schema)

    def fetch_bound(self, query: str, values: Sequence, data_type: pa.DataType) -> Any:
        """Run a scalar query and return the resulting offset, or None if it is null."""
        (batch,) = self.fetch(query, values, pa.schema({"bound": data_type}))
        return batch[0][0].as_py()

    def execute(self, *statements: str) -> None:
        """Execute DDL or DML statements in a single transaction."""
        if self.needs_begin:
            statements = "BEGIN", *statements, "COMMIT"
        with closing(self.connect(writable=True)) as connection:
            with closing(connection.cursor()) as cursor:
                for statement in statements:
                    cursor.execute(statement)
            connection.commit()

    def insert(self, table: str, batches: Iterable[pa.RecordBatch]) -> None:
        """Insert rows in a single transaction so that a failed task leaves no partial writes."""
        with closing(self.connect(writable=True)) as connection:
            with closing(connection.cursor()) as cursor:
                for batch in batches:
                    placeholders = ", ".join(self._markers(batch.num_columns))
                    rows = zip(
                        *(map(self.parameter, column.to_pylist()) for column in batch)
                    )
                    cursor.executemany(
                        f"INSERT INTO {table} VALUES ({placeholders})", list(rows)
                    )
            connection.commit()

    def _raw_rows(self, query: str, values: Sequence) -> Iterator[Sequence[tuple]]:
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            params = [list(map(self.parameter, values))] if values else []
            cursor.execute(self._with_markers(query), *params)
            while rows := cursor.fetchmany(self.fetch_size):
                yield rows

    def _with_markers(self, query: str) -> str:
        placeholders = self._markers(query.count(PARAMETER_PLACEHOLDER))
        if "%s" in placeholders:
            query = query.replace("%", "%%")
        return "".join(
            map(str.__add__, query.split(PARAMETER_PLACEHOLDER), [*placeholders, ""])
        )

    def _markers(self, count: int) -> list[str]:
        placeholder = {"qmark": "?", "format": "%s", "pyformat": "%s"}.get(
            self.module.paramstyle
        )
        return [placeholder or f":{i}" for i in range(1, count + 1)]

    def _field(self, name: str, sql_type: str) -> StructField:
        base_type = re.sub(r"\s*\(.*\)", "", sql_type).upper()
        type_args = [int(arg) for arg in re.findall(r"[0-9]+", sql_type)]
        if base_type in ("DECIMAL", "NUMERIC") and type_args:
            return StructField(name, DecimalType(*type_args))
        if base_type not in self.types:
            raise DefinitionError(
                f"column {name} has the unsupported type {sql_type!r}"
            )
        return StructField(name, self.types[base_type])


class SQLite(Dialect):
    """SQLite dialect. Dates and timestamps are ISO text, with a space separator and no time zone."""

    module_name = "sqlite3"
    needs_begin = True

    # SQLite integers and floats are 64-bit, and computed columns have no declared type.
    types = {
        **_SQL_TYPES,
        **dict.fromkeys(("INT", "INTEGER"), LongType()),
        **dict.fromkeys(("REAL", "FLOAT"), DoubleType()),
        "": StringType(),
    }

    def connect(self, writable: bool = False) -> Any:
        path = quote(self.address.removeprefix("sqlite:"))
        timeout_seconds = float(self.arguments.get("timeout", LOCK_WAIT_SECONDS))
        mode = "rwc" if writable else "ro"
        return self.module.connect(
            f"file:{path}?mode={mode}", timeout=timeout_seconds, uri=True
        )

    def parameter(self, value: Any) -> Any:
        if isinstance(value, datetime):
            naive_timestamp = value.replace(tzinfo=None) - (
                value.utcoffset() or timedelta()
            )
            # Shorter forms of the same timestamp sort before this one, as `(low, high]` requires.
            return naive_timestamp.isoformat(" ", "microseconds")
        if isinstance(value, date):
            return value.isoformat()
        return float(value) if isinstance(value, Decimal) else value

    def fetch_bound(self, query: str, values: Sequence, data_type: pa.DataType) -> Any:
        """Fetch an offset bound and validate that it round-trips as a bind parameter.

        SQLite is dynamically typed, and a bound that doesn't match its stored value would lose rows.
        """
        [[(raw_value,)]] = self._raw_rows(query, values)
        value = _to_arrow_array([raw_value], data_type)[0].as_py()
        param = self.parameter(value)
        if param != raw_value and not (
            isinstance(param, str) and param.startswith(str(raw_value))
        ):
            raise DefinitionError(
                f"SQLite holds the offset {raw_value!r}, which it would not match with {param!r}; "
                "follow a query that gives the column in that form"
            )
        return value

    def schema(self, relation: str) -> StructType:
        with closing(self.connect()) as connection:
            connection.execute(f"CREATE TEMP VIEW followed AS SELECT * FROM {relation}")
            columns = connection.execute(
                "SELECT name, type FROM pragma_table_info('followed')"
            )
            return StructType([self._field(*column) for column in columns])

    def sql_type(self, data_type: DataType) -> str:
        if isinstance(data_type, DecimalType) and data_type.precision > _DOUBLE_DIGITS:
            raise DefinitionError(
                f"SQLite would round the values of {data_type.simpleString()}"
            )
        return super().sql_type(data_type)


class DuckDB(Dialect):
    """DuckDB dialect. Supports concurrent reader processes and uses Arrow for reads and writes."""

    module_name = "duckdb"
    needs_begin = True

    def connect(self, writable: bool = False) -> Any:
        path = self.address.removeprefix("duckdb:")
        deadline = time.monotonic() + LOCK_WAIT_SECONDS
        while True:
            try:
                return self.module.connect(
                    path, read_only=not writable, config=self.arguments
                )
            except self.module.IOException as exc:
                if "Conflicting lock" not in str(exc) or time.monotonic() > deadline:
                    raise
                time.sleep(0.05)

    def schema(self, relation: str) -> StructType:
        with closing(self.connect()) as connection:
            columns = connection.execute(
                f"DESCRIBE SELECT * FROM {relation}"
            ).fetchall()
            return StructType([self._field(*column[:2]) for column in columns])

    def insert(self, table: str, batches: Iterable[pa.RecordBatch]) -> None:
        with closing(self.connect(writable=True)) as connection:
            connection.begin()
            for batch in batches:
                connection.register("arrivals", pa.table(batch))
                connection.execute(f"INSERT INTO {table} SELECT * FROM arrivals")
            connection.commit()

    def fetch(
        self, query: str, values: Sequence, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as connection:
            result = connection.sql(self._with_markers(query), params=values)
            for batch in result.to_arrow_reader(self.fetch_size):
                yield batch.rename_columns(schema.names).cast(schema)


_DIALECT_BY_SCHEME = {"sqlite": SQLite, "duckdb": DuckDB}


def get_dialect(options: TableOptions) -> Dialect | None:
    """Return the DB-API dialect for the configured database, or None if there isn't one."""
    if options.get(URL) is None:
        return None
    if options.get(MODULE_OPTION):
        return Dialect(options)
    dialect_cls = _DIALECT_BY_SCHEME.get(
        options.get(URL).removeprefix("jdbc:").partition(":")[0]
    )
    return dialect_cls(options) if dialect_cls else None


def prefers_jdbc(options: TableOptions) -> bool:
    """Return True if a JDBC driver is set without a Python module, or no DB-API dialect applies."""
    jdbc_driver_only = options.get(JDBC_CLASS) and not options.get(MODULE_OPTION)
    return bool(jdbc_driver_only) or get_dialect(options) is None


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    """Convert fetched values, typed or text (as from SQLite), to an Arrow array of `data_type`."""
    column = pa.array(values)
    if pa.types.is_decimal(data_type):
        column = pc.round(column.cast(pa.decimal256(76, 38)), data_type.scale)
    if pa.types.is_timestamp(data_type) and pa.types.is_string(column.type):
        column = column.cast(pa.timestamp("us"))
    return column.cast(data_type)
