"""Test helpers for building small DataFrames and comparing results with DuckDB."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType, TimestampType

from tidemark.functions.basics import named

SAMPLE_FIELDS = (
    "id bigint, tiny tinyint, small smallint, medium int, single float, twice double, "
    "precise decimal(22,21), instant timestamp, day date, clock timestamp_ntz, label string"
)
SAMPLE_OFFSETS = [field.split()[0] for field in SAMPLE_FIELDS.split(", ")[:-1]]

# 02:30 on March 9 falls in New York's daylight saving time gap.
_TIMES = [
    "2025-03-08 22:00:00",
    "2025-03-08 23:30:00.000001",
    "2025-03-09 02:30:00",
    "2025-03-09 22:00:00",
    "2025-03-09 22:00:00.000001",
    "2025-03-13 12:00:00.25",
]
SAMPLE_ROWS = [
    *(
        (
            n,
            121 + n,
            n,
            n,
            *[f"{n}.3"] * 2,
            f"{n}.{'0' * 20}7",
            time,
            time[:10],
            time,
            f"row {n}",
        )
        for n, time in enumerate(_TIMES, 1)
    ),
    (7, None, None, None, "NaN", "Infinity", None, None, None, None, ""),
    (8, None, None, None, "-Infinity", None, None, None, None, None, None),
]

CONCURRENT_CASES = 6


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame by casting stringified values to the schema. Timestamps are in UTC."""
    schema = StructType.fromDDL(schema_ddl)
    string_columns = {
        field.name: pa.array(
            [None if row[i] is None else str(row[i]) for row in rows], pa.string()
        )
        for i, field in enumerate(schema)
    }

    def cast_column(field):
        tz_suffix = "Z" if isinstance(field.dataType, TimestampType) else ""
        return (
            concat(named(field.name), lit(tz_suffix))
            .cast(field.dataType)
            .alias(field.name)
        )

    return spark.createDataFrame(pa.table(string_columns)).select(
        *map(cast_column, schema)
    )


def create_ids_df(spark, ids):
    """Create a DataFrame with a single `id` column."""
    return create_df(spark, "id bigint", [(value,) for value in ids])


def collect_row_counts(df):
    """Collect the rows into a Counter of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_sorted_values(df, column="id"):
    """Collect a column's values in ascending order."""
    return sorted(row[0] for row in df.select(column).collect())


class RecordingSink:
    """A sink that records each batch's ids, keyed by batch number."""

    def __init__(self):
        self.batches = {}

    def __call__(self, df, batch):
        self.batches[batch.number] = collect_sorted_values(df)

    @property
    def ids(self):
        return sorted(value for batch in self.batches.values() for value in batch)


def check_concurrently(cases, check):
    """Run independent cases concurrently, since stream startup dominates small tests."""
    with ThreadPoolExecutor(CONCURRENT_CASES) as pool:
        return list(pool.map(check, cases))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_equals_sql(result, sql, data_dir):
    """Assert that an Arrow table matches the query's schema and rows, including duplicates."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result)
        connection.execute(f"CREATE TABLE expected AS {sql}")

        def get_schema(table):
            return [
                column[:2]
                for column in connection.execute(f"DESCRIBE {table}").fetchall()
            ]

        def except_all(left, right):
            return connection.execute(f"FROM {left} EXCEPT ALL FROM {right}").fetchall()

        assert get_schema("actual") == get_schema("expected")
        assert except_all("actual", "expected") == []
        assert except_all("expected", "actual") == []
