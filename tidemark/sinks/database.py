"""Bulk loads and streaming writes to a relational database over JDBC or DB-API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
)

from tidemark.errors import DefinitionError, LoadError
from tidemark.functions.basics import empty_table, named
from tidemark.functions.offsets import valid_offset_or_null
from tidemark.offsets.axes import get_axis_for_type
from tidemark.offsets.ranges import Batch
from tidemark.session import cached
from tidemark.shipping import shipping_own_code
from tidemark.sinks.files import BATCH_NO, require_replay
from tidemark.sources.dialects import get_dialect, prefers_jdbc
from tidemark.sources.jdbc import JdbcDatabase
from tidemark.sources.options import (
    JDBC_CLASS,
    OFFSET_COLUMN,
    TABLE,
    URL,
    StreamOptions,
    TableOptions,
)
from tidemark.sources.relations import open_database
from tidemark.storage import Folder, generate_unique_path

CONNECTION_SETTINGS = "spark.tidemark.jdbc."
ROWS_PER_INSERT = 10_000
LOAD_ATTEMPTS = 3

# Embedded Derby does not require authentication.
_DERBY_OPTIONS = {
    JDBC_CLASS: "org.apache.derby.jdbc.EmbeddedDriver",
    "user": "app",
    "password": "",
}

# Rename statements for databases that don't use ALTER TABLE ... RENAME TO.
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {old} TO {new}",
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new}'",
}


def get_connection_options(spark: SparkSession) -> dict[str, str]:
    """The connection options that the session names as `spark.tidemark.jdbc.url`, `.user` etc.

    Without them, a new embedded Derby database in the shared folder stands in. Only one process
    can open that, so a session with separate executors has to name its database.
    """
    options = {
        key.removeprefix(CONNECTION_SETTINGS): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(CONNECTION_SETTINGS)
    }
    if options:
        return options
    folder = Folder(spark, generate_unique_path(spark, "database"))
    if not folder.uri.startswith("file:"):
        raise DefinitionError(
            f"set {CONNECTION_SETTINGS}url to a database that executors reach"
        )
    return {
        URL: f"jdbc:derby:{folder.uri.removeprefix('file:')};create=true",
        **_DERBY_OPTIONS,
    }


def load_table(
    df: DataFrame,
    conn_options: Mapping[str, str],
    table: str,
    column_types: Mapping[str, str] | None = None,
    indexed: str | None = None,
) -> None:
    """Overwrite a table with `df`, using at most `numPartitions` connections.

    `column_types` maps columns to Spark type names; unsupported types are widened. NaN and
    infinite values are written as null because most databases cannot store them. An index is
    created on the `indexed` column after the load so that range queries avoid a full scan.

    Rows are loaded into a staging table that replaces the target once it is complete, so a failed
    load leaves the existing data intact.
    """
    base_name = table.rpartition(".")[2]
    staging_name = f"{table}_{uuid.uuid4().hex[:8]}"
    staging = _open_table(df.sparkSession, conn_options, staging_name)
    staging.create(df.schema, column_types or {})
    try:
        staging.fill(df, "1 = 1", is_empty=True)
        dialect = (
            TableOptions(conn_options).get(URL).removeprefix("jdbc:").partition(":")[0]
        )
        rename_sql = _RENAME_SQL_BY_DIALECT.get(
            dialect, "ALTER TABLE {old} RENAME TO {new}"
        )
        swap_ddl = [
            *staging.dropping(table),
            rename_sql.format(old=staging_name, new=base_name),
        ]
        if indexed is not None:
            swap_ddl.append(
                f"CREATE INDEX {base_name}_offsets ON {table} ({staging.quoted(indexed)})"
            )
        staging.execute(*swap_ddl)
    except BaseException:
        staging.execute(*staging.dropping(staging_name))
        raise


def run_statements(
    spark: SparkSession, conn_options: Mapping[str, str], *statements: str
) -> None:
    """Execute DDL or DML statements in a single transaction, in a dedicated database session."""
    _open_table(spark, conn_options, None).execute(*statements)


def read_table(
    spark: SparkSession, conn_options: Mapping[str, str], table: str, split_by: str
) -> DataFrame:
    """Read an entire database table over parallel connections, range-partitioned on `split_by`."""
    options = StreamOptions({**conn_options, TABLE: table, OFFSET_COLUMN: split_by})
    return open_database(spark, options).read_all()


class DatabaseSink:
    """Appends a single stream's batches to a database table, adding a `batch_no` column.

    A commit log table, `<table>_batches`, stores the marker of each committed batch. A replayed
    batch overwrites the rows from its previous attempt. Any other batch that reuses a committed
    batch number is rejected.
    """

    def __init__(
        self, spark: SparkSession, conn_options: Mapping[str, str], table: str
    ):
        self._spark = spark
        self._connection = conn_options
        self._name = table
        self._ledger = f"{table}_batches"
        self._table = _open_table(spark, conn_options, table)
        self._number = self._table.quoted(BATCH_NO)

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        committed_markers = list(self._marks(f"{self._number} >= {batch.number}"))
        for committed_marker in committed_markers:
            require_replay(batch.number, committed_marker, batch.mark)
        if committed_markers:
            self.reopen(batch.number)
        with cached(
            df.withColumn(BATCH_NO, lit(batch.number).cast("bigint"))
        ) as batch_df:
            self._table.fill(batch_df, f"{self._number} = {batch.number}")
        marker_json = json.dumps(batch.mark).replace("'", "''")
        self._table.execute(
            f"INSERT INTO {self._ledger} VALUES ({batch.number}, '{marker_json}')"
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table for the stream's schema and a commit log, replacing any that exist."""
        empty_df = empty_table(
            self._spark, StructType([*schema, StructField(BATCH_NO, LongType())])
        )
        load_table(empty_df, self._connection, self._name, indexed=BATCH_NO)
        columns_ddl = f"{self._number} BIGINT NOT NULL PRIMARY KEY, mark VARCHAR(2000)"
        self._table.execute(
            *self._table.dropping(self._ledger),
            f"CREATE TABLE {self._ledger} ({columns_ddl})",
        )

    def reopen(self, batch_no: int) -> None:
        """Remove a batch from the commit log so that any batch can overwrite it."""
        self._table.execute(
            f"DELETE FROM {self._ledger} WHERE {self._number} = {batch_no}"
        )

    def last_mark(self) -> dict | None:
        """Return the marker of the latest committed batch, for use with `TableStream.after`."""
        is_latest = f"{self._number} = (SELECT MAX({self._number}) FROM {self._ledger})"
        return next(self._marks(is_latest), None)

    def _marks(self, predicate: str) -> Iterator[dict | None]:
        query = f"SELECT mark FROM {self._ledger} WHERE {predicate}"
        return map(json.loads, self._table.values(query, pa.string()))


def _open_table(
    spark: SparkSession, conn_options: Mapping[str, str], table: str | None
) -> _Table:
    options = TableOptions({**conn_options, TABLE: table})
    return _JdbcTable(spark, options) if prefers_jdbc(options) else _DbApiTable(options)


class _Table:
    """Base class for database tables written by Spark tasks."""

    def __init__(self, options: TableOptions):
        self._options = options
        self._name = options.get(TABLE)

    def fill(self, df: DataFrame, part: str, is_empty: bool = False) -> None:
        """Replace the rows matching the SQL predicate `part` with `df`.

        Each task commits once. A task lost just after its commit is retried and writes duplicates,
        so the row count is validated afterwards and the load is retried on a mismatch.
        """
        finite_columns = {
            field.name: valid_offset_or_null(
                named(field.name), get_axis_for_type(field.dataType)
            )
            for field in df.schema
            if isinstance(field.dataType, (FloatType, DoubleType))
        }
        expected_count = df.count()
        count_query = f"SELECT COUNT(*) AS n FROM {self._name} WHERE {part}"
        for attempt in range(LOAD_ATTEMPTS):
            if attempt or not is_empty:
                self.execute(f"DELETE FROM {self._name} WHERE {part}")
            self.append(df.withColumns(finite_columns))
            (actual_count,) = self.values(count_query, pa.int64())
            if actual_count == expected_count:
                return
        raise LoadError(
            f"{self._name} holds {actual_count} rows after a load of {expected_count}"
        )

    def create(self, schema: StructType, column_types: Mapping[str, str]) -> None:
        raise NotImplementedError

    def append(self, df: DataFrame) -> None:
        raise NotImplementedError

    def values(self, query: str, value_type: pa.DataType) -> list:
        """Collect a single-column query into a list. Intended for small results."""
        raise NotImplementedError

    def execute(self, *statements: str) -> None:
        raise NotImplementedError

    def dropping(self, table: str) -> list[str]:
        """Return the statements needed to drop `table` if it exists."""
        raise NotImplementedError

    def quoted(self, column: str) -> str:
        raise NotImplementedError


class _JdbcTable(_Table):
    """A table written with Spark's built-in JDBC writer."""

    def __init__(self, spark: SparkSession, options: TableOptions):
        super().__init__(options)
        self._spark = spark
        self._database = JdbcDatabase(spark, options)

    def create(self, schema: StructType, column_types: Mapping[str, str]) -> None:
        writer = self._writer(empty_table(self._spark, schema))
        if column_types:
            columns_ddl = ", ".join(
                f"`{name}` {dtype}" for name, dtype in column_types.items()
            )
            writer = writer.option("createTableColumnTypes", columns_ddl)
        writer.save()

    def append(self, df: DataFrame) -> None:
        self._writer(df).save(mode="append", batchsize=ROWS_PER_INSERT)

    def values(self, query: str, value_type: pa.DataType) -> list:
        return [row[0] for row in self._database.query(query).collect()]

    def execute(self, *statements: str) -> None:
        self._database.execute(*statements)

    def dropping(self, table: str) -> list[str]:
        return [f"DROP TABLE {table}"] if self._database.has_table(table) else []

    def quoted(self, column: str) -> str:
        return self._database.quoted(column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self._options.for_reader())
        return writer.options(
            dbtable=self._name, numPartitions=self._options.partitions
        )


class _DbApiTable(_Table):
    """A table that Spark tasks write through a Python DB-API module."""

    def __init__(self, options: TableOptions):
        super().__init__(options)
        self._dialect = get_dialect(options)

    def create(self, schema: StructType, column_types: Mapping[str, str]) -> None:
        types = {field.name: field.dataType for field in schema}
        types.update(
            (name, DataType.fromDDL(dtype)) for name, dtype in column_types.items()
        )
        columns_ddl = ", ".join(
            f"{self.quoted(name)} {self._dialect.sql_type(dtype)}"
            for name, dtype in types.items()
        )
        self.execute(f"CREATE TABLE {self._name} ({columns_ddl})")

    def append(self, df: DataFrame) -> None:
        dialect, table = self._dialect, self._name

        def insert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            dialect.insert(table, batches)
            return iter(())

        with shipping_own_code():
            insert_df = df.coalesce(self._options.partitions).mapInArrow(
                insert_partition, df.schema
            )
        insert_df.write.format("noop").mode("append").save()

    def values(self, query: str, value_type: pa.DataType) -> list:
        batches = self._dialect.fetch(query, [], pa.schema({"value": value_type}))
        return [value for batch in batches for value in batch[0].to_pylist()]

    def execute(self, *statements: str) -> None:
        self._dialect.execute(*statements)

    def dropping(self, table: str) -> list[str]:
        return [f"DROP TABLE IF EXISTS {table}"]

    def quoted(self, column: str) -> str:
        return self._dialect.quoted(column)
