"""Jobs that backtest stream settings against the write history of source_rows.

The table records each row's commit time, so a run can read a point-in-time snapshot. Successive
runs share a checkpoint, and late commits become visible when they originally did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidemark.functions.basics import literal_table
from tidemark.functions.offsets import WIDE_INTEGER, from_position, offset_literal
from tidemark.jobs.billing import (
    MID_MARCH,
    WEEK,
    as_of_predicate,
    create_table_stream,
    with_run_no,
)
from tidemark.offsets.ranges import Batch
from tidemark.sinks.files import BATCH_NO, BatchFolders
from tidemark.storage import generate_unique_path
from tidemark.streaming.drills import tagged
from tidemark.streaming.merging import InsertNewKeys
from tidemark.streaming.table_stream import TableStream

# As-of timestamps (UTC) of the stream runs. The last run sees every row.
POLL_TIMES = ("2025-03-10 12:00:00", MID_MARCH, "2025-03-28 12:00:00", None)
BEFORE_FIRST_ROW = "2025-02-28 12:00:00"


def stream_growing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll an initially empty table by ID. Rows that commit behind the current offset are lost."""
    source_args = (
        spark,
        data_dir,
        "source_rows",
        "row_id",
        ["row_id", "account_id", "amount"],
    )
    streams = [
        create_table_stream(*source_args, where=as_of_predicate(as_of))
        for as_of in (BEFORE_FIRST_ROW, *POLL_TIMES)
    ]
    return _copy_in_runs(streams).drop(BATCH_NO)


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start at the latest offset as of mid-March and deliver only rows with later timestamps."""
    streams = _create_as_of_streams(
        spark, data_dir, (MID_MARCH, None), step=WEEK, startingOffset="latest"
    )
    return _copy_in_runs(streams).drop("run_no")


def stream_with_safety_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag the latest timestamp by a day so rows committed up to a day late are still delivered."""
    return _copy_in_runs(
        _create_as_of_streams(spark, data_dir, POLL_TIMES, safetyLag="PT24H")
    ).drop(BATCH_NO)


def stream_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-read a two-day lookback window on each poll and flag the recovered late-arriving rows."""
    streams = _create_as_of_streams(spark, data_dir, POLL_TIMES, lookback="PT48H")
    output_dir = generate_unique_path(spark, "lookback")
    schema = with_run_no(streams[0].schema).add("recovered", "boolean")
    sink = BatchFolders(spark, f"{output_dir}/rows", schema)
    insert_new_keys = InsertNewKeys(sink, "row_id", "row_time")

    def flag_and_insert(batch_df: DataFrame, batch: Batch) -> None:
        is_late = lit(False)
        if batch.previous_end is not None:
            is_late = col("row_time") <= offset_literal(
                batch.previous_end, streams[0].axis
            )
        insert_new_keys(batch_df.withColumn("recovered", is_late), batch)

    for run_no, stream in enumerate(streams, 1):
        stream.catch_up(
            tagged(flag_and_insert, run_no=run_no), f"{output_dir}/checkpoint"
        )
    return sink.read().drop(BATCH_NO)


def stream_growing_table_ranged(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weekly batches of a growing table. Each run resumes from the previous end offset."""
    streams = _create_as_of_streams(spark, data_dir, POLL_TIMES, step=WEEK)
    output_dir = generate_unique_path(spark, "backtest")
    sink = BatchFolders(spark, f"{output_dir}/rows", streams[0].schema)
    batch_records = []
    for run_no, stream in enumerate(streams, 1):
        batches = stream.catch_up(sink, f"{output_dir}/checkpoint")
        batch_records += [(batch.number, run_no, batch.end) for batch in batches]
    totals = sink.read().groupBy(BATCH_NO)
    totals = totals.agg(
        count("*").alias("n"), F.sum(col("row_id").cast(WIDE_INTEGER)).alias("id_sum")
    )
    batches_df = literal_table(
        spark, batch_records, f"{BATCH_NO} bigint, run_no int, end_time bigint"
    )
    batches_df = batches_df.withColumn(
        "end_time", from_position(col("end_time"), streams[0].axis)
    )
    return batches_df.join(totals, BATCH_NO, "left").fillna({"n": 0})


def _create_as_of_streams(
    spark: SparkSession, data_dir: str, moments: Sequence[str | None], **options: str
) -> list[TableStream]:
    source_args = spark, data_dir, "source_rows", "row_time", ["row_id", "row_time"]
    return [
        create_table_stream(*source_args, where=as_of_predicate(as_of), **options)
        for as_of in moments
    ]


def _copy_in_runs(streams: Sequence[TableStream]) -> DataFrame:
    spark = streams[0].spark
    output_dir = generate_unique_path(spark, "backtest")
    sink = BatchFolders(spark, f"{output_dir}/rows", with_run_no(streams[0].schema))
    for run_no, stream in enumerate(streams, 1):
        stream.catch_up(tagged(sink, run_no=run_no), f"{output_dir}/checkpoint")
    return sink.read()
