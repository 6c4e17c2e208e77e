"""Jobs that compute the bounds and size of each batch of a rate-limited stream, by offset type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.billing import load
from tidemark.plans.windows import (
    plan_equal_windows,
    plan_windows,
    plan_windows_of_columns,
)


def window_plan_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill of source_rows in 1,000 windows over its sparse 64-bit ID."""
    return plan_equal_windows(load(spark, data_dir, "source_rows"), "row_id", 1000)


def window_plan_small_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan windows over the 8-, 16- and 32-bit offsets of source_rows, where steps may overflow."""
    steps = {"seq_byte": "10", "seq_short": "48", "seq_int": "1440"}
    return plan_windows_of_columns(
        load(spark, data_dir, "source_rows"), steps, "bigint"
    )


def window_plan_floating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan windows over the float and double offsets of source_rows, rounding as a stream would."""
    steps = {"score_double": "0.1", "score_float": "0.1"}
    return plan_windows_of_columns(
        load(spark, data_dir, "source_rows"), steps, "double"
    )


def window_plan_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan windows over the decimal offset of source_rows, exact to all 21 decimal places."""
    return plan_windows(load(spark, data_dir, "source_rows"), "score_decimal", "0.25")


def window_plan_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan six-hour windows over source_rows. Gaps in writes appear as empty windows."""
    return plan_windows(load(spark, data_dir, "source_rows"), "row_time", "PT6H")


def window_plan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weekly windows over the ledger, starting in June 2023."""
    ledger_df = load(spark, data_dir, "daily_postings")
    return plan_windows(ledger_df, "posting_date", "P7D", start="2023-06-01")


def window_plan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan windows over the ledger, each ending one calendar month after the previous one."""
    return plan_windows(load(spark, data_dir, "daily_postings"), "posting_date", "P1M")
