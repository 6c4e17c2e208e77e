"""Reconcile and repair landed_rows, the copy of source_rows written by an at-least-once stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.jobs.billing import load
from tidemark.operators.copies import CopyAudit, deduplicate_writes
from tidemark.storage import materialize

COPIED_COLUMNS = ("account_id", "row_time", "amount")


def reconcile_copy_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the copy with the source across 200 id windows to find mismatched ranges."""
    return _build_audit(spark, data_dir).by_window(200, "amount")


def reconcile_copy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every id that is missing, duplicated or changed in the copy, or not in the source."""
    return _build_audit(spark, data_dir).problems()


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest id ranges that cover exactly the rows missing from the copy."""
    bound_columns = (
        col(bound).alias(f"{bound}_row_id") for bound in ("first", "last", "after")
    )
    return _build_audit(spark, data_dir).missing_ranges().select(*bound_columns, "n")


def repair_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy, flagging the rows that were inserted or updated."""
    return materialize(_build_audit(spark, data_dir).repaired(), "repaired-copy")


def compact_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the copy with replays and retries deduplicated, keeping the latest write per id."""
    deduplicated_df = deduplicate_writes(
        load(spark, data_dir, "landed_rows"), "row_id", "landed_at"
    )
    return materialize(deduplicated_df, "compacted-copy")


def _build_audit(spark: SparkSession, data_dir: str) -> CopyAudit:
    source_df, copy_df = (
        load(spark, data_dir, table) for table in ("source_rows", "landed_rows")
    )
    return CopyAudit(source_df, copy_df, "row_id", COPIED_COLUMNS)
