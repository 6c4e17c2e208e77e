"""Jobs that choose batch sizes and split points from a table's offset distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.basics import truncating_divide
from tidemark.jobs.billing import load
from tidemark.offsets.axes import MICROS_PER_SECOND
from tidemark.plans.sizing import compare_ranges, plan_by_row_budget
from tidemark.plans.splits import (
    choose_split_points,
    bisect_ranges,
    plan_parallel_reads,
)

CANDIDATE_RANGES = ("PT1M", "PT15M", "PT1H", "PT6H", "P1D", "P7D")


def range_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranges from a minute to a week by batch count, empty batches and max batch size."""
    stats_df = compare_ranges(
        load(spark, data_dir, "source_rows"), "row_time", CANDIDATE_RANGES
    )
    seconds = truncating_divide(col("range_ticks"), MICROS_PER_SECOND)
    return stats_df.select(seconds.alias("range_seconds"), "*").drop("range_ticks")


def row_budget_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan windows of up to 1% of the ledger's rows, never splitting a date across windows."""
    windows_df = plan_by_row_budget(
        load(spark, data_dir, "daily_postings"), "posting_date", parts=100
    )
    return windows_df.withColumnsRenamed({"first": "first_date", "last": "last_date"})


def parallel_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per reader when each day of source_rows is split into 16 equal-width ranges."""
    return plan_parallel_reads(
        load(spark, data_dir, "source_rows"), "row_time", "PT24H", pieces=16
    )


def balanced_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose timestamps that split source_rows roughly evenly across 64 readers."""
    split_points_df = choose_split_points(
        load(spark, data_dir, "source_rows"), "row_time", readers=64
    )
    return split_points_df.withColumnRenamed("split_point", "split_time")


def split_oversized_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect the time range of source_rows until no subrange contains over 0.1% of the rows."""
    return bisect_ranges(load(spark, data_dir, "source_rows"), "row_time", parts=1000)
