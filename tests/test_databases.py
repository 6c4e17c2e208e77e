"""Tests that loads, sinks and range reads behave the same over JDBC and DB-API."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds, when

from tests.support import (
    RecordingSink,
    create_ids_df,
    collect_row_counts,
    collect_sorted_values,
)
from tidemark import (
    Batch,
    Bounds,
    DatabaseSink,
    DefinitionError,
    OffsetRange,
    TableStream,
)
from tidemark.errors import LoadError
from tidemark.sinks import database
from tidemark.sinks.database import get_connection_options, load_table, read_table


@pytest.fixture(scope="module", params=["derby", "duckdb", "sqlite"])
def connection(request, spark, tmp_path_factory):
    if request.param == "derby":
        return {**get_connection_options(spark), "numPartitions": 2}
    path = tmp_path_factory.mktemp(request.param) / "billing.db"
    return {"url": f"jdbc:{request.param}:{path}", "numPartitions": 2}


def inject_duplicate_commits(monkeypatch, times):
    """Duplicate the rows of the next `times` appends to simulate a task retry after commit."""
    remaining = iter(range(times))
    for table_cls in (database._JdbcTable, database._DbApiTable):

        def append(self, rows, original_append=table_cls.append):
            original_append(
                self, rows if next(remaining, None) is None else rows.union(rows)
            )

        monkeypatch.setattr(table_cls, "append", append)


def test_load_overwrites_table_and_round_trips(spark, sample, connection):
    df = sample.drop("precise", "clock", "label")
    load_table(create_ids_df(spark, [99]), connection, "loaded")
    load_table(df, connection, "loaded", indexed="id")
    stored_df = read_table(spark, connection, "loaded", split_by="twice")
    typed_df = stored_df.select(*(col(name).cast(dtype) for name, dtype in df.dtypes))
    finite_cols = {
        name: when(col("id") <= 6, col(name)) for name in ("single", "twice")
    }
    assert collect_row_counts(typed_df) == collect_row_counts(
        df.withColumns(finite_cols)
    )


def test_load_retries_after_duplicate_commit(spark, connection, monkeypatch):
    inject_duplicate_commits(monkeypatch, times=1)
    load_table(create_ids_df(spark, [1, 1, None]), connection, "retried")
    assert collect_row_counts(read_table(spark, connection, "retried", "id")) == {
        (1,): 2,
        (None,): 1,
    }


def test_load_preserves_existing_table_when_retries_are_exhausted(
    spark, connection, monkeypatch
):
    load_table(create_ids_df(spark, [7]), connection, "doubled")
    inject_duplicate_commits(monkeypatch, times=database.LOAD_ATTEMPTS)
    with pytest.raises(LoadError, match="holds 2 rows after a load of 1"):
        load_table(create_ids_df(spark, [1]), connection, "doubled")
    assert collect_sorted_values(read_table(spark, connection, "doubled", "id")) == [7]


def test_skewed_range_is_partitioned_evenly(spark, connection):
    seconds = when(col("id") < 7000, 40_000 + col("id") / 1000).otherwise(col("id") * 8)
    skewed_df = spark.range(10_000).withColumn("at", timestamp_seconds(seconds))
    load_table(skewed_df, connection, "burst")
    options = {
        **connection,
        "dbtable": "burst",
        "offsetColumn": "at",
        "numPartitions": 8,
    }
    stream = TableStream(spark, **options)
    df = stream.read(OffsetRange(None, stream.bounds().newest))
    partition_sizes = collect_sorted_values(
        df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 10_000)
    assert partition_sizes[-1] <= 1500


def test_partition_column_distributes_rows_with_equal_or_null_offsets(
    spark, connection
):
    load_table(
        spark.range(8).selectExpr("id", "nullif(id % 2, 0) AS tie"), connection, "tied"
    )
    options = {**connection, "partitionColumn": "id", "lowerBound": 0, "upperBound": 8}
    df = read_table(spark, options, "tied", split_by="tie")
    assert collect_sorted_values(df.groupBy(spark_partition_id()).count(), "count") == [
        2,
        2,
        2,
        2,
    ]
    assert collect_sorted_values(df) == list(range(8))


def test_replayed_batch_overwrites_previous_attempt(spark, connection):
    sink = DatabaseSink(spark, connection, "replica")
    sink.create(create_ids_df(spark, []).schema)
    for batch_id, ids in ((0, [1]), (1, [2, 3]), (1, [2, 4])):
        sink(create_ids_df(spark, ids), Batch(batch_id, OffsetRange(None, 4)))
    assert sorted(read_table(spark, connection, "replica", "id").collect()) == [
        (1, 0),
        (2, 1),
        (4, 1),
    ]


def test_where_option_filters_rows_and_bounds(spark, connection):
    load_table(create_ids_df(spark, range(1, 6)), connection, "filtered")
    options = {
        "dbtable": "filtered",
        "offsetColumn": "id",
        "where": '"id" = 2 OR "id" = 4',
    }
    stream = TableStream(spark, **connection, **options)
    assert stream.bounds() == Bounds(2, 4)
    assert collect_sorted_values(stream.read(OffsetRange(2, 9))) == [4]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("TIMESTAMP", ["2025-03-01 09:00:00", "2025-03-02T09:00:00"]),
        ("DECIMAL(10,2)", [1, 2.004]),
    ],
)
def test_sqlite_rejects_bound_that_would_lose_rows(spark, tmp_path, kind, values):
    with closing(sqlite3.connect(tmp_path / "a.db")) as conn, conn:
        conn.execute(f"CREATE TABLE loose (id {kind})")
        conn.executemany("INSERT INTO loose VALUES (?)", zip(values))
    url = f"jdbc:sqlite:{tmp_path}/a.db"
    stream = TableStream(spark, url=url, dbtable="loose", offsetColumn="id")
    with pytest.raises(DefinitionError, match="would not match"):
        stream.catch_up(RecordingSink(), str(tmp_path / "checkpoint"))


def test_sqlite_rejects_decimal_that_would_lose_precision(sample, tmp_path):
    with pytest.raises(DefinitionError, match="would round"):
        load_table(
            sample.select("precise"), {"url": f"jdbc:sqlite:{tmp_path}/a.db"}, "rounded"
        )
