"""Monitor all streams that read the billing database, using their configs and offset logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tidemark.jobs.billing import WEEK, create_table_stream, load
from tidemark.operators.definitions import validate_definitions
from tidemark.operators.offset_logs import (
    compare_with_previous,
    find_restart_points,
    measure_backlogs,
    measure_logged_batches,
)
from tidemark.session import run_concurrently
from tidemark.sinks.files import BatchFolders
from tidemark.storage import generate_unique_path
from tidemark.streaming.checkpoints import read_offset_log

# Maximum offset range per scheduled run for each source_rows stream, keyed by offset column.
SCHEDULED_RANGES = {"row_id": "5000000000", "row_time": WEEK, "row_date": "P1M"}

# The fleet's checkpoints store instants, so timestamp_ntz offset columns are not supported.
FLEET_OFFSET_TYPES = (
    "tinyint smallint int bigint float double decimal date timestamp".split()
)


def validate_stream_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted config against the database catalog and report its first error."""
    definitions_df = load(spark, data_dir, "stream_configs")
    catalog_df = load(spark, data_dir, "source_columns")
    return validate_definitions(definitions_df, catalog_df, FLEET_OFFSET_TYPES)


def compare_logged_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive logged offsets to detect rewinds, stalls and missing entries."""
    return compare_with_previous(load(spark, data_dir, "offset_log"))


def restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stream will start from scratch, resume or replay a batch on restart."""
    definitions_df = load(spark, data_dir, "stream_configs")
    return find_restart_points(definitions_df, load(spark, data_dir, "offset_log"))


def backlog_per_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stream's pending rows, and flag streams past the source's maximum offset."""
    log_df, source_df = (
        load(spark, data_dir, table) for table in ("offset_log", "source_rows")
    )
    return measure_backlogs(log_df, source_df)


def stream_backlog_from_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger three streams once each, then measure their backlogs from their checkpoints."""
    base_dir = generate_unique_path(spark, "fleet")

    def trigger_once(offset_column: str) -> None:
        stream_args = (
            spark,
            data_dir,
            "source_rows",
            offset_column,
            ["row_id", offset_column],
        )
        stream = create_table_stream(*stream_args, step=SCHEDULED_RANGES[offset_column])
        target = BatchFolders(spark, f"{base_dir}/rows/{offset_column}", stream.schema)
        stream.run_once(target, f"{base_dir}/checkpoints/{offset_column}")

    run_concurrently(spark, trigger_once, SCHEDULED_RANGES)
    log_df = read_offset_log(spark, [f"{base_dir}/checkpoints/*"])
    backlogs_df = measure_backlogs(log_df, load(spark, data_dir, "source_rows"))
    offset_column = substring_index("stream_id", "/", -1).alias("offset_column")
    return backlogs_df.select(offset_column, "batch_no", "status", "n_pending")


def logged_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and total amount that each logged batch would read if replayed now."""
    log_df, source_df = (
        load(spark, data_dir, table) for table in ("offset_log", "source_rows")
    )
    sizes_df = measure_logged_batches(log_df, source_df, "amount")
    return sizes_df.withColumn("amount_sum", col("amount_sum").cast("decimal(24,2)"))
