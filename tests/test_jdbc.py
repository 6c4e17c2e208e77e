"""Tests for JDBC streams and loads against an embedded Derby database."""

import time

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import (
    SAMPLE_OFFSETS,
    RecordingSink,
    check_concurrently,
    create_ids_df,
    collect_row_counts,
    collect_sorted_values,
)
from tidemark import (
    OffsetRange,
    StreamFolder,
    TableStream,
    catch_up,
    register,
    run_once,
)
from tidemark.session import temporary_settings
from tidemark.sinks.database import get_connection_options, load_table, read_table
from tidemark.sources.jdbc import JdbcDatabase
from tidemark.streaming.runs import running

COLUMNS = [name for name in SAMPLE_OFFSETS if name != "clock"]


@pytest.fixture(scope="module")
def connection(spark, sample):
    connection = get_connection_options(spark)
    load_table(
        sample.select(*COLUMNS),
        connection,
        "samples",
        {"precise": "decimal(31,21)"},
        "id",
    )
    return connection


def test_rows_are_delivered_exactly_once_for_each_offset_type(
    spark, connection, tmp_path
):
    steps = {**dict.fromkeys(COLUMNS, "2"), "instant": "P1DT12H", "day": "P2D"}

    def check_offset_column(column):
        options = {
            "offsetColumn": column,
            "maxTriggerOffsetRange": steps[column],
            "numPartitions": 3,
        }
        sink = RecordingSink()
        stream = TableStream(spark, dbtable="samples", **connection, **options)
        stream.catch_up(sink, str(tmp_path / column))
        assert sink.ids == list(range(1, 9 if column == "id" else 7)), column
        assert len(sink.batches) >= 3, column

    check_concurrently(COLUMNS, check_offset_column)


@pytest.mark.parametrize("column", ["single", "twice"])
def test_floating_point_bounds_match_stored_values_exactly(spark, connection, column):
    stream = TableStream(spark, dbtable="samples", offsetColumn=column, **connection)
    for inclusive, ids in ((True, [2, 3, 4]), (False, [3, 4])):
        assert (
            collect_sorted_values(
                stream.read(OffsetRange.parse(stream.axis, "2.3", "4.3", inclusive))
            )
            == ids
        )


def test_partitioned_range_read_uses_predicate_pushdown(spark, connection, capsys):
    stream = TableStream(
        spark, dbtable="samples", offsetColumn="id", numPartitions=3, **connection
    )
    df = stream.read(OffsetRange(1, 7)).select("id")
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "*GreaterThan(id,3), *LessThanOrEqual(id,5)" in plan
    assert "ReadSchema: struct<id:bigint>" in plan
    assert collect_sorted_values(df.groupBy(spark_partition_id()).count(), "count") == [
        2,
        2,
        2,
    ]


def test_partition_column_distributes_rows_with_equal_offsets(spark, connection):
    partitioning = {
        "partitionColumn": "id",
        "lowerBound": 3,
        "upperBound": 6,
        "numPartitions": 3,
    }
    stream = TableStream(
        spark, dbtable="samples", offsetColumn="day", **partitioning, **connection
    )
    assert stream.axis.format(stream.bounds().newest) == "2025-03-13"
    df = stream.read(OffsetRange.parse(stream.axis, "2025-03-08", "2025-03-09"))
    assert sorted(df.select("id", spark_partition_id()).collect()) == [
        (3, 0),
        (4, 1),
        (5, 2),
    ]


def test_query_source_uses_schema_and_bounds_of_query_result(
    spark, connection, tmp_path
):
    query = 'SELECT "id", "medium" * 10 AS "Mixed Case" FROM samples WHERE "id" > 2'
    options = {
        "query": query,
        "offsetColumn": "mixed case",
        "maxTriggerOffsetRange": "10",
    }
    sink = RecordingSink()
    TableStream(spark, **connection, **options).run_once(sink, str(tmp_path))
    assert sink.batches == {0: [3, 4]}


def test_load_overwrites_table_and_preserves_finite_values(spark, sample, connection):
    df = sample.select(*COLUMNS)
    for _ in range(2):
        load_table(df, connection, "reloaded", dict(df.dtypes), indexed="id")
    stored_df = read_table(spark, connection, "reloaded", split_by="day")
    finite_cols = {
        name: when(col("id") <= 6, col(name)) for name in ("single", "twice")
    }
    assert collect_row_counts(stored_df) == collect_row_counts(
        df.withColumns(finite_cols)
    )


def test_load_creates_index(spark, connection):
    query = "SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex"
    indexes_df = spark.read.format("jdbc").options(query=query, **connection).load()
    assert "SAMPLES_OFFSETS" in collect_sorted_values(indexes_df, "conglomeratename")


def read_stream(spark, connection, **options):
    register(spark)
    return spark.readStream.format("tidemark").options(**connection, **options).load()


def test_streaming_df_respects_starting_offset_max_range_and_checkpoint(
    spark, connection, tmp_path
):
    def check_case(case):
        column, start, step, runs, expected_ids = case
        options = {"offsetColumn": column, "startingOffset": start}
        options |= {"maxTriggerOffsetRange": step} if step else {}
        stream_df = read_stream(spark, connection, dbtable="samples", **options)
        folder = tmp_path / f"{column}-{start}-{step}-{len(runs)}"
        target = StreamFolder(stream_df, str(folder / "rows"), "json")
        for run in runs:
            run(target.writer(str(folder / "checkpoint")))
        assert collect_sorted_values(target.read()) == list(expected_ids), case

    check_concurrently(
        [
            *(
                (column, "earliest", None, [catch_up], range(1, 7))
                for column in COLUMNS[1:]
            ),
            ("id", "3", None, [catch_up], range(3, 9)),
            ("precise", "3", None, [catch_up], range(3, 7)),
            ("single", "earliest", "1", [run_once], [1, 2]),
            ("instant", "earliest", "P1DT0H0M0.0S", [run_once], range(1, 5)),
            ("day", "earliest", "P0Y0M1D", [run_once], range(1, 6)),
            ("medium", "earliest", "2", [run_once, catch_up], range(1, 7)),
            ("instant", "earliest", "P2D", [run_once, catch_up], range(1, 7)),
        ],
        check_case,
    )


def test_resumed_stream_polls_only_for_max_offset(
    spark, connection, tmp_path, monkeypatch
):
    stream = TableStream(spark, dbtable="samples", offsetColumn="id", **connection)
    stream.catch_up(RecordingSink(), str(tmp_path))
    sql_log, query = [], JdbcDatabase.query
    monkeypatch.setattr(
        JdbcDatabase, "query", lambda *args: sql_log.append(args[1]) or query(*args)
    )
    assert stream.catch_up(RecordingSink(), str(tmp_path)) == []
    assert sql_log == ['SELECT MAX("id") AS bound FROM samples']


def test_stopped_stream_does_not_leak_connections(spark, connection, tmp_path):
    def count_open_sessions():
        query = "SELECT xid FROM syscs_diag.transaction_table WHERE type = 'UserTransaction'"
        return (
            spark.read.format("jdbc").options(query=query, **connection).load().count()
        )

    initial_count = count_open_sessions()
    stream_df = read_stream(spark, connection, dbtable="samples", offsetColumn="id")
    catch_up(
        StreamFolder(stream_df, str(tmp_path / "rows")).writer(
            str(tmp_path / "checkpoint")
        )
    )
    assert count_open_sessions() == initial_count


def test_processing_time_trigger_reads_concurrent_inserts(spark, connection, tmp_path):
    load_table(create_ids_df(spark, []), connection, "live")
    stream = TableStream(spark, dbtable="live", offsetColumn="id", **connection)
    sink = RecordingSink()
    with running(stream.start(sink, str(tmp_path), "50 milliseconds")) as query:
        for new_ids in ([1, 2], [5], [6, 9]):
            writer = (
                create_ids_df(spark, new_ids)
                .coalesce(1)
                .write.format("jdbc")
                .mode("append")
            )
            writer.options(dbtable="live", **connection).save()
        deadline = time.monotonic() + 60
        while 9 not in sink.ids and time.monotonic() < deadline:
            query.awaitTermination(0.05)
    assert sink.ids == [1, 2, 5, 6, 9]


def test_connection_options_are_read_from_spark_conf(spark):
    # The URL and user are dummy test values.
    options = {"url": "jdbc:example://db.invalid", "user": "loader"}
    settings = {f"spark.tidemark.jdbc.{name}": value for name, value in options.items()}
    with temporary_settings(spark, settings):
        assert get_connection_options(spark) == options
