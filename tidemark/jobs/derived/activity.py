"""Streaming aggregations, routing and joins over source rows and outbox messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.billing import WEEK, create_table_stream, load
from tidemark.operators.joins import find_hot_keys
from tidemark.sinks.files import BATCH_NO, StreamFolder
from tidemark.storage import generate_unique_path
from tidemark.streaming.routing import LateRowRouter
from tidemark.streaming.runs import catch_up, use_rocksdb_state_store
from tidemark.streaming.stateful import (
    AggregateTable,
    FirstPerKey,
    distinct_per_group,
    join_within,
    totals_per_interval,
)
from tidemark.streaming.table_stream import TableStream


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the row count and total amount per `kind` and UTC hour."""
    columns = ["row_time", "kind", "amount"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_time", columns, step=WEEK
    )
    totals_df = totals_per_interval(stream, "PT1H", "kind", "amount")
    totals_df = totals_df.withColumnRenamed("interval_start", "hour_start")
    return _maintain_aggregate(stream, totals_df, ["hour_start", "kind"])


def stream_daily_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the row count and approximate distinct account count per business day."""
    columns = ["row_id", "row_date", "account_id"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_id", columns
    ).in_batches(8)
    daily_df = distinct_per_group(stream, "row_date", "account_id")
    return _maintain_aggregate(
        stream, daily_df.withColumnRenamed("n_distinct", "n_accounts"), ["row_date"]
    )


def stream_route_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream source_rows by id; rows over an hour late or with a null time go to a side output."""
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_id", ["row_id", "row_time"]
    ).in_batches(8)
    base_dir = generate_unique_path(spark, "routes")
    router = LateRowRouter(stream, base_dir, "row_time", tolerance="PT1H")
    stream.catch_up(router, f"{base_dir}/checkpoint")
    return (
        router.main.read().union(router.side.read()).select("row_id", BATCH_NO, "route")
    )


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the outbox stream, keeping the first message for each `message_key`."""
    columns = ["message_id", "message_key", "created_at", "payload"]
    stream = create_table_stream(
        spark, data_dir, "outbox_messages", "message_id", columns
    ).in_batches(8)
    base_dir = generate_unique_path(spark, "relayed")
    deduplicator = FirstPerKey(stream, f"{base_dir}/messages", "message_key")
    with use_rocksdb_state_store(spark):
        catch_up(deduplicator.writer(f"{base_dir}/checkpoint"))
    return deduplicator.read().drop(BATCH_NO)


def stream_join_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each row to its outbox messages sent within an hour, using a stream-stream join."""
    row_columns = ["row_id", "account_id", "row_time"]
    message_columns = ["message_id", "row_id", "created_at"]
    row_stream = create_table_stream(
        spark, data_dir, "source_rows", "row_time", row_columns, step=WEEK
    )
    message_stream = create_table_stream(
        spark, data_dir, "outbox_messages", "created_at", message_columns, step="PT120H"
    )
    hot_keys = find_hot_keys(load(spark, data_dir, "outbox_messages"), "row_id")
    joined_df = join_within(row_stream, message_stream, "row_id", "PT1H", hot_keys)
    joined_df = joined_df.select("message_id", "row_id", "account_id", "wait_micros")
    base_dir = generate_unique_path(spark, "pairs")
    target = StreamFolder(joined_df, f"{base_dir}/pairs")
    with use_rocksdb_state_store(spark):
        catch_up(target.writer(f"{base_dir}/checkpoint"))
    return target.read()


def _maintain_aggregate(
    stream: TableStream, aggregated_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    base_dir = generate_unique_path(stream.spark, "aggregate")
    table = AggregateTable(aggregated_df, f"{base_dir}/groups", key)
    with use_rocksdb_state_store(stream.spark):
        catch_up(table.writer(f"{base_dir}/checkpoint"))
    return table.read()
