"""Jobs that serialize rows to JSON or convert them to a different schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import ShortType, StringType, StructField, StructType

from tidemark.functions.json_write import json_text
from tidemark.jobs.billing import load
from tidemark.operators.payloads import (
    ERROR_COLUMN,
    RECORD_COLUMN,
    with_converted_record,
)

# The narrower schema expected by a downstream consumer, and the source column for each field.
EXPORT_SCHEMA = StructType(
    [
        StructField("ref", StringType()),
        StructField("counter", ShortType(), nullable=False),
        StructField("day", StringType()),
        StructField("amount", StringType()),
    ]
)
EXPORT_COLUMN_MAPPING = {
    "ref": "row_id",
    "counter": "seq_int",
    "day": "row_date",
    "amount": "amount",
}


def json_write_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each source row to compact JSON, preserving nulls and microsecond precision."""
    row = struct(
        "row_id", "account_id", "row_date", "row_time", "amount", "kind", "note"
    )
    return load(spark, data_dir, "source_rows").select(
        "row_id", json_text(row).alias("json_text")
    )


def json_write_pretty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each account version to pretty-printed JSON."""
    state = struct("tier", "credit_limit", "display_name").alias("state")
    document = json_text(
        struct("version_id", "account_id", "is_deleted", state), pretty=True
    )
    versions_df = load(spark, data_dir, "account_versions")
    return versions_df.select("version_id", document.alias("json_text"))


def json_convert_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source row to the export schema, or report its conversion error."""
    source_df = load(spark, data_dir, "source_rows")
    converted_df = with_converted_record(
        source_df, EXPORT_SCHEMA, EXPORT_COLUMN_MAPPING
    )
    return converted_df.select("row_id", RECORD_COLUMN, ERROR_COLUMN)
