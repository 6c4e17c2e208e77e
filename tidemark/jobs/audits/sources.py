"""Audit whether the billing tables are safe to read incrementally, based on actual commit times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.billing import COMMIT_TIME_COLUMN, OFFSET_COLUMNS, load
from tidemark.operators.offset_health import assess_offset_columns, find_widest_gaps
from tidemark.operators.polling import (
    count_losses_by_lag,
    find_missed_rows,
    find_replica_drift,
    summarize_commit_delays,
)

HOURLY = "PT1H"
CANDIDATE_LAG_SECONDS = (0, 60, 3_600, 21_600, 86_400, 432_000)
DELAY_PERCENTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}


def offset_column_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which candidate offset columns of source_rows increase in commit order."""
    return assess_offset_columns(
        load(spark, data_dir, "source_rows"), OFFSET_COLUMNS, COMMIT_TIME_COLUMN
    )


def widest_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 longest time gaps between rows, which may indicate outages or data loss."""
    gaps_df = find_widest_gaps(
        load(spark, data_dir, "source_rows"), "row_time", count=100
    )
    return gaps_df.withColumnRenamed("width", "gap_micros")


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that hourly polling by timestamp would silently miss, and why."""
    source_df = load(spark, data_dir, "source_rows")
    return find_missed_rows(source_df, "row_id", "row_time", COMMIT_TIME_COLUMN, HOURLY)


def safety_lag_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that hourly polling would still miss under each candidate safety lag."""
    source_df = load(spark, data_dir, "source_rows")
    return count_losses_by_lag(
        source_df, "row_time", COMMIT_TIME_COLUMN, HOURLY, CANDIDATE_LAG_SECONDS
    )


def commit_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between event time and commit time."""
    source_df = load(spark, data_dir, "source_rows")
    return summarize_commit_delays(
        source_df, "row_time", COMMIT_TIME_COLUMN, DELAY_PERCENTILES
    )


def replica_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that drift in a replica that polls by `updated_at` every midnight."""
    return find_replica_drift(
        load(spark, data_dir, "account_versions"),
        key="account_id",
        version="version_id",
        offset="updated_at",
        deleted="is_deleted",
        committed=COMMIT_TIME_COLUMN,
        interval="P1D",
    )
