"""Jobs that stream a static table, covering each offset type, starting offset and range type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rpad, when

from tidemark.functions.basics import literal_table, union_all
from tidemark.functions.offsets import WIDE_INTEGER, from_position
from tidemark.jobs.billing import (
    OFFSET_COLUMNS,
    WEEK,
    StreamRunner,
    copy_to_folder,
    create_table_stream,
    table_path,
)
from tidemark.session import run_concurrently
from tidemark.sinks.files import BATCH_NO, BatchFolders, StreamFolder
from tidemark.sources.datasource import register
from tidemark.storage import generate_unique_path
from tidemark.streaming.progress import ProgressLog
from tidemark.streaming.runs import catch_up
from tidemark.streaming.table_stream import TableStream

NUMERIC_STARTS = {
    "seq_byte": "110",
    "seq_short": "999",
    "seq_int": "9000",
    "row_id": "99000000000",
    "score_float": "3",
    "score_double": "3",
    "score_decimal": "3",
}
NUMERIC_RANGES = {
    "seq_byte": "1",
    "seq_short": "100",
    "seq_int": "5000",
    "row_id": "1000000000",
    "score_float": "1",
    "score_double": "1",
    "score_decimal": "1",
}

# Offset columns of the streams whose progress is logged, with unnormalized user-supplied ranges.
PROGRESS_LOG_RANGES = {
    "row_date": "p1w",
    "row_time": "p3dt6h",
    "score_decimal": ".25e1",
}

SOURCE_ROWS_SCHEMA = """
    row_id bigint, seq_byte tinyint, seq_short smallint, seq_int int, score_float float,
    score_double double, score_decimal decimal(22,21), row_time timestamp, row_date date,
    account_id bigint, kind string, amount decimal(14,2), note string, visible_at timestamp
"""


def stream_table_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of source_rows by ID to a JSON directory and read it back losslessly."""
    register(spark)
    source_options = {
        "path": table_path(data_dir, "source_rows"),
        "offsetColumn": "row_id",
    }
    stream_df = spark.readStream.format("tidemark").options(**source_options).load()
    output_dir = generate_unique_path(spark, "copy")
    sink = StreamFolder(stream_df, f"{output_dir}/rows", "json")
    catch_up(sink.writer(f"{output_dir}/checkpoint"))
    return sink.read()


def stream_by_each_offset_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy source_rows once per offset type and return each copy's row count and checksums."""
    options = dict.fromkeys(OFFSET_COLUMNS, {})
    return _checksums_per_column(spark, data_dir, options, TableStream.catch_up)


def stream_from_numeric_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy and checksum source_rows from an inclusive starting offset on each numeric column."""
    options = {
        column: {"startingOffset": start} for column, start in NUMERIC_STARTS.items()
    }
    return _checksums_per_column(spark, data_dir, options, TableStream.catch_up)


def stream_once_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy only the first offset range of each numeric column and return the output checksums."""
    options = {column: {"step": step} for column, step in NUMERIC_RANGES.items()}
    return _checksums_per_column(spark, data_dir, options, TableStream.run_once)


def stream_once_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the first 24 hours of source_rows in a single trigger, as a scheduled job would."""
    return _copy_first_range(spark, data_dir, "row_time", "P1DT0H0M0.0S")


def stream_once_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the earliest business date of source_rows and the following day in a single trigger."""
    return _copy_first_range(spark, data_dir, "row_date", "P0Y0M1D")


def stream_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy source_rows with an explicit schema, resolving the offset column case-insensitively."""
    source_options = {
        "path": table_path(data_dir, "source_rows"),
        "offsetColumn": "ROW_DATE",
    }
    return copy_to_folder(
        TableStream(spark, schema=SOURCE_ROWS_SCHEMA, **source_options)
    ).drop(BATCH_NO)


def stream_from_timestamp_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill source_rows in weekly batches, starting on March 12."""
    source_args = (
        spark,
        data_dir,
        "source_rows",
        "row_time",
        ["row_id", "row_time", "amount"],
    )
    return copy_to_folder(
        create_table_stream(
            *source_args, step=WEEK, startingOffset="2025-03-12 00:00:00"
        )
    )


def stream_drain_by_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyless ledger, three calendar months per batch, preserving duplicate rows."""
    columns = ["account_id", "posting_date", "book", "amount"]
    return copy_to_folder(
        create_table_stream(
            spark, data_dir, "daily_postings", "posting_date", columns, step="P3M"
        )
    )


def stream_local_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill events by a timestamp without time zone, one week of wall-clock time per batch."""
    columns = ["event_id", "ts", "event_type"]
    return copy_to_folder(
        create_table_stream(spark, data_dir, "events", "ts", columns, step=WEEK)
    )


def stream_query_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one market segment's orders from a SQL query source, one year per batch."""
    query = f"""
        SELECT o_orderkey, c_name, o_orderdate
        FROM parquet.`{table_path(data_dir, "orders")}`
        JOIN parquet.`{table_path(data_dir, "customer")}` ON o_custkey = c_custkey
        WHERE c_mktsegment = 'BUILDING'
    """
    return copy_to_folder(
        TableStream(
            spark,
            query=query,
            offsetColumn="o_orderdate",
            maxTriggerOffsetRange="P365D",
        )
    )


def stream_drain_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write source_rows to a sink in two-day batches and list all batches, including empty ones."""
    columns = ["row_id", "row_time", "amount"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_time", columns, step="PT48H"
    )
    output_dir = generate_unique_path(spark, "drain")
    sink = BatchFolders(spark, f"{output_dir}/rows", stream.schema)
    end_offsets = [
        (batch.number, batch.end)
        for batch in stream.catch_up(sink, f"{output_dir}/checkpoint")
    ]
    totals = sink.read().groupBy(BATCH_NO)
    totals = totals.agg(count("*").alias("n"), F.sum("amount").alias("amount_sum"))
    batches_df = literal_table(spark, end_offsets, f"{BATCH_NO} bigint, end bigint")
    end_time = from_position(col("end"), stream.axis).alias("end_time")
    return (
        batches_df.select(BATCH_NO, end_time)
        .join(totals, BATCH_NO, "left")
        .fillna({"n": 0})
    )


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three streams and return the offsets and input row count reported for each batch."""
    output_dir = generate_unique_path(spark, "progress")
    progress_log = ProgressLog(spark, f"{output_dir}/log")

    def run_stream(column: str) -> None:
        stream = create_table_stream(
            spark,
            data_dir,
            "source_rows",
            column,
            ["row_id", column],
            PROGRESS_LOG_RANGES[column],
        )
        sink = BatchFolders(spark, f"{output_dir}/{column}/rows", stream.schema)
        writer = stream.writer(
            stream.frame(), sink, f"{output_dir}/{column}/checkpoint"
        )
        catch_up(progress_log.watch(writer, column))

    with progress_log.listening():
        run_concurrently(spark, run_stream, PROGRESS_LOG_RANGES)
    is_timestamp = col("offset_column") == "row_time"
    width = len("yyyy-mm-dd hh:mm:ss.ffffff")
    padded_offsets = {
        name: when(is_timestamp, rpad(name, width, "0")).otherwise(col(name))
        for name in ("start_offset", "end_offset")
    }
    return progress_log.read().drop("stream").withColumns(padded_offsets)


def _copy_first_range(
    spark: SparkSession, data_dir: str, column: str, step: str
) -> DataFrame:
    columns = ["row_id", column, "account_id", "amount"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", column, columns, step=step
    )
    return copy_to_folder(stream, "json", TableStream.run_once).drop(BATCH_NO)


def _checksums_per_column(
    spark: SparkSession,
    data_dir: str,
    options: Mapping[str, Mapping[str, str]],
    run: StreamRunner,
) -> DataFrame:
    def copy_and_checksum(column: str) -> DataFrame:
        columns = ["row_id", "amount", column]
        stream = create_table_stream(
            spark, data_dir, "source_rows", column, columns, **options[column]
        )
        return copy_to_folder(stream, "json", run).agg(
            lit(column).alias("offset_column"),
            count("*").alias("n"),
            F.sum(col("row_id").cast(WIDE_INTEGER)).alias("id_sum"),
            F.sum("amount").alias("amount_sum"),
        )

    return union_all(run_concurrently(spark, copy_and_checksum, options))
