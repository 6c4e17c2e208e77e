"""Tests for `readStream.format("tidemark")` on Parquet, SQLite and DuckDB."""

import sqlite3
from contextlib import closing

import duckdb
import pytest

from tests.support import (
    SAMPLE_OFFSETS,
    check_concurrently,
    create_ids_df,
    collect_row_counts,
    create_df,
    collect_sorted_values,
)
from tidemark import (
    DataLossError,
    DefinitionError,
    StreamFolder,
    catch_up,
    register,
    run_once,
)
from tidemark.errors import InjectedFailure
from tidemark.storage import Folder, shared_root
from tidemark.streaming.runs import own_errors


def read_stream(spark, schema=None, **options):
    register(spark)
    reader = spark.readStream.format("tidemark").options(**options)
    with own_errors():
        return (reader.schema(schema) if schema else reader).load()


def copy(stream_df, folder, run=catch_up):
    target = StreamFolder(stream_df, str(folder / "rows"), "json")
    run(target.writer(str(folder / "checkpoint")))
    return target.read()


@pytest.fixture(scope="module")
def duckdb_url(sample_path, tmp_path_factory):
    path = tmp_path_factory.mktemp("duckdb") / "billing.db"
    with duckdb.connect(path) as connection:
        connection.execute(f"CREATE TABLE samples AS FROM '{sample_path}/*.parquet'")
    return f"jdbc:duckdb:{path}"


@pytest.fixture(scope="module")
def sqlite_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("sqlite") / "billing.db"
    rows = [
        (1, "2025-03-01 00:00:00", "2025-03-01", 0.1),
        (2, "2025-03-01 01:00:00", "2025-03-01", 0.3),
        (3, "2025-03-01 01:00:00.000000", "2025-03-02", 2),
        (4, "2025-03-01 01:00:00.5", "2025-03-03", 10.25),
        (5, None, None, None),
    ]
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            'CREATE TABLE fees (id INTEGER, "Paid At" TIMESTAMP, day DATE, fee DECIMAL(6,2))'
        )
        connection.executemany("INSERT INTO fees VALUES (?, ?, ?, ?)", rows)
    return str(path)


@pytest.mark.parametrize("kind", ["parquet", "duckdb"])
def test_rows_are_copied_unchanged_for_every_offset_type(
    spark, sample, sample_path, duckdb_url, tmp_path, kind
):
    database_options = {"url": duckdb_url, "dbtable": "samples"}
    source_options = {"path": sample_path} if kind == "parquet" else database_options

    def check(column):
        copied_df = copy(
            read_stream(spark, OFFSETCOLUMN=column, **source_options), tmp_path / column
        )
        expected_df = sample if column == "id" else sample.filter("id <= 6")
        assert copied_df.dtypes == expected_df.dtypes
        assert (
            copied_df.exceptAll(expected_df).isEmpty()
            and expected_df.exceptAll(copied_df).isEmpty()
        ), column

    check_concurrently(SAMPLE_OFFSETS, check)


def test_single_trigger_reads_one_range_from_inclusive_starting_offset(
    spark, sample_path, tmp_path
):
    def check(case):
        column, start, step, expected_ids = case
        options = {
            "offsetColumn": column,
            "startingOffset": start,
            "maxTriggerOffsetRange": step,
        }
        stream_df = read_stream(spark, path=sample_path, **options)
        assert (
            collect_sorted_values(copy(stream_df, tmp_path / column, run_once))
            == expected_ids
        ), column

    check_concurrently(
        [
            ("id", "earliest", "1", [1, 2]),
            ("tiny", "126", "100", [5, 6]),
            ("single", "2.3", "1", [2, 3]),
            ("precise", "3", "1", [3]),
            ("instant", "earliest", "P1DT0H0M0.0S", [1, 2, 3, 4]),
            ("clock", "2025-03-09 02:30:00", "PT19H30M", [3, 4]),
            ("day", "earliest", "P0Y0M1D", [1, 2, 3, 4, 5]),
            ("medium", "latest", "1", []),
        ],
        check,
    )


def test_first_query_adds_no_shared_environment_variables(spark, sample_path, tmp_path):
    session = spark.newSession()
    stream_df = read_stream(session, path=sample_path, offsetColumn="id")
    source = (
        session._jsparkSession.sessionState()
        .dataSourceManager()
        .lookupDataSource("tidemark")
    )
    env_vars = source.dataSourceCls().envVars()
    initial_names = set(env_vars)
    assert copy(stream_df, tmp_path).count() == 8
    assert set(env_vars) == initial_names


def test_restarts_from_checkpoint_neither_lose_nor_duplicate_rows(spark, tmp_path):
    path = str(tmp_path / "source")
    create_ids_df(spark, range(1, 8)).write.parquet(path)
    stream_df = read_stream(
        spark, path=path, offsetColumn="id", maxTriggerOffsetRange="3"
    )
    assert collect_sorted_values(copy(stream_df, tmp_path, run_once)) == [1, 2, 3, 4]
    create_ids_df(spark, [4, 8]).write.mode("append").parquet(path)
    assert collect_sorted_values(copy(stream_df, tmp_path)) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert collect_sorted_values(copy(stream_df, tmp_path)) == [1, 2, 3, 4, 5, 6, 7, 8]
    create_ids_df(spark, [1]).write.mode("overwrite").parquet(path)
    with pytest.raises(DataLossError):
        copy(stream_df, tmp_path)


def test_staged_batches_are_cleaned_up_by_next_query(spark, sample_path, tmp_path):
    def list_staging_dirs():
        return set(Folder(spark, shared_root(spark)).matching("tidemark/landed-*"))

    initial_dirs = list_staging_dirs()
    stream_df = read_stream(
        spark, path=sample_path, offsetColumn="id", maxTriggerOffsetRange="3"
    )
    copy(stream_df, tmp_path, run_once)
    assert copy(stream_df, tmp_path).count() == 8
    assert list_staging_dirs() <= initial_dirs


def test_failed_micro_batch_is_replayed_with_same_batch_number(
    spark, sample_path, tmp_path
):
    stream_df = read_stream(
        spark, path=sample_path, offsetColumn="id", maxTriggerOffsetRange="3"
    )
    attempts = []

    def fail_on_second_call(batch_df, batch_no):
        attempts.append((batch_no, collect_sorted_values(batch_df)))
        if len(attempts) == 2:
            raise InjectedFailure("on cue")

    writer = stream_df.writeStream.foreachBatch(fail_on_second_call)
    writer.option("checkpointLocation", str(tmp_path))
    with pytest.raises(InjectedFailure):
        catch_up(writer)
    catch_up(writer)
    assert attempts == [(0, [1, 2, 3, 4]), (1, [5, 6, 7]), (1, [5, 6, 7]), (2, [8])]


def test_sqlite_text_and_numeric_offsets_are_compared_by_value(
    spark, sqlite_path, tmp_path
):
    def check(case):
        column, start, step, expected_ids = case
        options = {
            "offsetColumn": column,
            "startingOffset": start,
            "maxTriggerOffsetRange": step,
        }
        stream_df = read_stream(
            spark, url=f"jdbc:sqlite:{sqlite_path}", dbtable="fees", **options
        )
        assert (
            collect_sorted_values(copy(stream_df, tmp_path / column, run_once))
            == expected_ids
        ), column

    check_concurrently(
        [
            ("paid at", "2025-03-01 01:00:00", "PT0.4S", [2, 3]),
            ("day", "earliest", "P1D", [1, 2, 3]),
            ("fee", "0.30", "1.7", [2, 3]),
        ],
        check,
    )


def test_query_streams_through_dbapi_module_with_declared_schema(
    spark, sqlite_path, tmp_path
):
    query = "SELECT id, fee * 3 AS fee FROM fees WHERE id <> 3"
    options = {
        "url": sqlite_path,
        "pythonModule": "sqlite3",
        "query": query,
        "offsetColumn": "id",
    }
    schema = "id int, fee decimal(8,2)"
    expected_df = create_df(
        spark, schema, [(1, "0.30"), (2, "0.90"), (4, "30.75"), (5, None)]
    )
    copied_df = copy(read_stream(spark, schema, fetchsize="1", **options), tmp_path)
    assert collect_row_counts(copied_df) == collect_row_counts(expected_df)
    with pytest.raises(DefinitionError, match="needs a declared schema"):
        read_stream(spark, **options)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({}, "needs the option offsetColumn"),
        ({"offsetColumn": "absent"}, "no column 'absent'"),
        ({"offsetColumn": "label"}, "not string"),
        ({"offsetColumn": "id", "maxTriggerOffsetRange": "-1"}, "positive"),
        ({"offsetColumn": "id", "query": "SELECT 1"}, "exactly one of"),
    ],
)
def test_load_rejects_invalid_definition(spark, sample_path, options, message):
    with pytest.raises(DefinitionError, match=message):
        read_stream(spark, path=sample_path, **options)


def test_declared_schema_with_mismatched_type_is_rejected(spark, sample_path, tmp_path):
    with pytest.raises(DefinitionError, match="declared as int but is bigint"):
        copy(
            read_stream(spark, "id int", path=sample_path, offsetColumn="id"), tmp_path
        )
