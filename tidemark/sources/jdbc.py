"""Read from a database with Spark's JDBC source and execute SQL statements over JDBC."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.basics import literal_table
from tidemark.functions.offsets import from_position, position_type
from tidemark.offsets.axes import Axis, DateAxis, FloatingAxis, Position, TimestampAxis
from tidemark.sources.options import FETCH_SIZE, JDBC_CLASS, URL, TableOptions


class JdbcDatabase:
    """JDBC client for the configured database. Connections are opened and closed per call."""

    def __init__(self, spark: SparkSession, options: TableOptions):
        self._spark = spark
        self._options = options
        self._dialect = self._java("org.apache.spark.sql.jdbc.JdbcDialects").get(
            options.get(URL)
        )

    def table(self, source: str, **options: str) -> DataFrame:
        """Load a table or aliased subquery.

        The fetch size is always set because some JDBC drivers buffer all rows without one.
        """
        reader = self._spark.read.format("jdbc").options(**self._options.for_reader())
        return reader.option(FETCH_SIZE, self._options.fetch_size).load(
            dbtable=source, **options
        )

    def query(self, sql: str) -> DataFrame:
        """Return the result of a SQL query as a DataFrame."""
        return self.table(f"({sql}) selected")

    def quoted(self, name: str) -> str:
        """Quote a column name for this database's dialect."""
        return self._dialect.quoteIdentifier(name)

    def literals(self, positions: Sequence[Position], axis: Axis) -> list[str]:
        """Format offsets as SQL literals, matching Spark's pushdown format for dates and times."""
        if isinstance(axis, FloatingAxis):
            return [f"{axis.rounded(position):.17e}" for position in positions]
        if not isinstance(axis, (DateAxis, TimestampAxis)):
            return list(map(axis.format, positions))
        positions_df = literal_table(
            self._spark, zip(positions), f"position {position_type(axis)}"
        )
        rows = positions_df.select(from_position(col("position"), axis))._jdf.collect()
        return [str(self._dialect.compileValue(row.get(0))) for row in rows]

    def has_table(self, name: str) -> bool:
        """Check whether a table exists by trying to query it, as Spark does."""
        try:
            self.execute(self._dialect.getTableExistsQuery(name))
        except Py4JJavaError:
            return False
        return True

    def execute(self, *statements: str) -> None:
        """Execute the statements once, in a single transaction, without returning rows."""
        if name := self._options.get(JDBC_CLASS):
            registry = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
            self._java(registry).register(name)
        properties = self._java("java.util.Properties")()
        for name, value in self._options.for_reader().items():
            if name.lower() not in (URL, JDBC_CLASS, FETCH_SIZE):
                properties.setProperty(name, value)
        manager = self._java("java.sql.DriverManager")
        with closing(
            manager.getConnection(self._options.get(URL), properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as jdbc_statement:
                        jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _java(self, class_name: str):
        return getattr(self._spark.sparkContext._jvm, class_name)
