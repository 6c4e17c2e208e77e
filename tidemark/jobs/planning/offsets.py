"""Individual streaming steps as batch jobs: compute bounds, read a range, serialize offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.offset_text import format_offset, parse_offset
from tidemark.jobs.billing import OFFSET_COLUMNS, load
from tidemark.offsets.axes import get_column_axis
from tidemark.plans import bounds

SECOND_WEEK = ("2025-03-08 00:00:00", "2025-03-15 00:00:00")
RANGE_BOUNDS = {
    "seq_byte": ("99", "110"),
    "seq_short": ("999", "1200"),
    "seq_int": ("9000", "20000"),
    "row_id": ("99000000000", "101000000000"),
    "score_float": ("3.1", "5.5"),
    "score_double": ("3.1", "5.5"),
    "score_decimal": ("3.1", "5.5"),
    "row_time": SECOND_WEEK,
    "row_date": ("2025-03-08", "2025-03-15"),
}


def offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the minimum and maximum of each offset column in source_rows."""
    return bounds.offset_bounds(load(spark, data_dir, "source_rows"), OFFSET_COLUMNS)


def read_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-read one week of charges with predicate pushdown and column pruning."""
    week_df = bounds.read_range(
        load(spark, data_dir, "source_rows"), "row_time", *SECOND_WEEK
    )
    charges_df = week_df.filter(col("kind") == "charge")
    return charges_df.select("row_id", "row_time", "account_id", "amount")


def typed_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in open, closed and unbounded ranges with string bounds, for each offset type."""
    return bounds.count_in_ranges(load(spark, data_dir, "source_rows"), RANGE_BOUNDS)


def offsets_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize offsets in checkpoint format and round-trip the types that can lose precision."""
    source_df = load(spark, data_dir, "source_rows")
    columns = {
        "id": "row_id",
        "decimal": "score_decimal",
        "date": "row_date",
        "time": "row_time",
        "float": "score_float",
        "double": "score_double",
    }
    axes = {
        kind: get_column_axis(source_df.schema, column)
        for kind, column in columns.items()
    }
    formatted_offsets = (
        format_offset(col(columns[kind]), axes[kind]).alias(f"{kind}_text")
        for kind in axes
    )
    parsed_offsets = {
        f"{kind}_back": parse_offset(col(f"{kind}_text"), axes[kind])
        for kind in ("float", "double", "decimal", "time")
    }
    return source_df.select("row_id", *formatted_offsets).withColumns(parsed_offsets)
