"""Derived account tables: current state, history, balances and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.billing import TWO_WEEKS, WEEK, create_table_stream, load
from tidemark.storage import generate_unique_path
from tidemark.streaming.accumulating import RunningBalances, Sessions
from tidemark.streaming.merging import CurrentStateTable, HistoryTable
from tidemark.streaming.routing import AsOfEnricher

# Columns that order an account's versions from oldest to newest.
VERSION_ORDER = ("updated_at", "version_id")


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's current state by upserting its versions and applying deletes."""
    state_columns = ["tier", "credit_limit", "display_name", "is_deleted"]
    columns = ["account_id", "version_id", "updated_at", *state_columns]
    stream = create_table_stream(
        spark, data_dir, "account_versions", "updated_at", columns, step=TWO_WEEKS
    )
    base_dir = generate_unique_path(spark, "current-state")
    accounts = CurrentStateTable(
        stream, f"{base_dir}/accounts", "account_id", VERSION_ORDER, "is_deleted"
    )
    stream.catch_up(accounts, f"{base_dir}/checkpoint")
    return accounts.read()


def stream_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account version's validity period (SCD Type 2), handling backdated versions."""
    columns = [
        "version_id",
        "account_id",
        "tier",
        "credit_limit",
        "updated_at",
        "is_deleted",
    ]
    stream = create_table_stream(
        spark, data_dir, "account_versions", "version_id", columns
    ).in_batches(4)
    base_dir = generate_unique_path(spark, "history")
    history = HistoryTable(
        stream, f"{base_dir}/periods", "account_id", *VERSION_ORDER, "is_deleted"
    )
    stream.catch_up(history, f"{base_dir}/checkpoint")
    return history.read()


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's running and minimum balance, restarting after the first batch."""
    columns = ["row_id", "account_id", "amount"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_id", columns
    ).in_batches(8)
    base_dir = generate_unique_path(spark, "balances")
    for run in (stream.run_once, stream.catch_up):
        balances = RunningBalances(
            stream, f"{base_dir}/balances", "account_id", "amount"
        )
        run(balances, f"{base_dir}/checkpoint")
    return balances.read().withColumnRenamed("last_offset", "last_row_id")


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's rows using a 30-minute inactivity gap."""
    columns = ["row_time", "account_id", "amount"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_time", columns, step=WEEK
    )
    base_dir = generate_unique_path(spark, "sessions")
    sessions = Sessions(
        stream, f"{base_dir}/sessions", "account_id", "amount", gap="PT30M"
    )
    stream.catch_up(sessions, f"{base_dir}/checkpoint")
    return sessions.read().drop("is_open")


def stream_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed row with its account's tier and credit limit as of its event time."""
    columns = ["row_id", "account_id", "row_time"]
    lookup_columns = ["version_id", "tier", "credit_limit"]
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_time", columns, step=WEEK
    )
    base_dir = generate_unique_path(spark, "enriched")
    enricher = AsOfEnricher(
        stream,
        f"{base_dir}/rows",
        load(spark, data_dir, "account_versions"),
        key="account_id",
        time="row_time",
        version_order=VERSION_ORDER,
        deleted="is_deleted",
        columns=lookup_columns,
    )
    stream.catch_up(enricher, f"{base_dir}/checkpoint")
    return enricher.enriched.read().select("row_id", "account_id", *lookup_columns)
