"""Bulk loads of a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidemark.jobs.billing import MID_MARCH, as_of_predicate, create_table_stream, load
from tidemark.sinks.backfill import SNAPSHOT_BATCH, backfill_windows, seed_with_snapshot
from tidemark.sinks.files import BATCH_NO, BatchFolders
from tidemark.storage import generate_unique_path


def backfill_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill source_rows in one job into the daily partitions a stream would have written."""
    source_df = load(spark, data_dir, "source_rows")
    backfilled_df = backfill_windows(
        source_df, "row_time", "PT24H", generate_unique_path(spark, "backfill")
    )
    return backfilled_df.select(
        "row_id", "row_time", "amount", col(BATCH_NO).alias("window_no")
    )


def snapshot_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a mid-March snapshot of source_rows, then stream only rows above its high-water mark."""
    columns = ["row_id", "row_time", "amount"]
    snapshot_df = (
        load(spark, data_dir, "source_rows")
        .filter(as_of_predicate(MID_MARCH))
        .select(*columns)
    )
    base_dir = generate_unique_path(spark, "seeded")
    target = BatchFolders(spark, f"{base_dir}/rows", snapshot_df.schema)
    high_water_mark = seed_with_snapshot(snapshot_df, "row_time", target)
    stream = create_table_stream(
        spark, data_dir, "source_rows", "row_time", columns, startAfter=high_water_mark
    )
    stream.catch_up(target, f"{base_dir}/checkpoint")
    phase = when(col(BATCH_NO) == SNAPSHOT_BATCH, "snapshot").otherwise("stream")
    return target.read().select(*columns, phase.alias("phase"))
