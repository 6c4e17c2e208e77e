"""Shared helpers for loading and streaming the billing tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.sinks.files import BatchFolders
from tidemark.storage import generate_unique_path
from tidemark.streaming.table_stream import Sink, TableStream

StreamRunner = Callable[[TableStream, Sink, str], object]

# Candidate offset columns of source_rows, one per offset type.
OFFSET_COLUMNS = (
    "row_id",
    "seq_byte",
    "seq_short",
    "seq_int",
    "score_float",
    "score_double",
    "score_decimal",
    "row_time",
    "row_date",
)

# Transaction commit time of a row, in every table that records it.
COMMIT_TIME_COLUMN = "visible_at"

WEEK = "PT168H"
TWO_WEEKS = "PT336H"

# UTC timestamp at which jobs that replay the database's history start or pause.
MID_MARCH = "2025-03-18 12:00:00"


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, table))


def as_of_predicate(as_of: str | None) -> str | None:
    """Build a `where` predicate for rows committed as of a UTC timestamp. None means no filter."""
    return as_of and f"{COMMIT_TIME_COLUMN} <= TIMESTAMP '{as_of}Z'"


def create_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    offset_column: str,
    columns: Sequence[str],
    step: str | None = None,
    **options: object,
) -> TableStream:
    """Create a stream that reads `columns` by `offset_column`, in ranges of at most `step`."""
    source_options = {"path": table_path(data_dir, table), "columns": ",".join(columns)}
    return TableStream(
        spark,
        offsetColumn=offset_column,
        maxTriggerOffsetRange=step,
        **source_options,
        **options,
    )


def copy_to_folder(
    stream: TableStream,
    file_format: str = "parquet",
    run: StreamRunner = TableStream.catch_up,
) -> DataFrame:
    """Run a stream into a new directory with a fresh checkpoint, and return its output."""
    base_dir = generate_unique_path(stream.spark, "copy")
    target = BatchFolders(stream.spark, f"{base_dir}/rows", stream.schema, file_format)
    run(stream, target, f"{base_dir}/checkpoint")
    return target.read()


def with_run_no(schema: StructType) -> StructType:
    """Append a `run_no` field to the schema, to record which run wrote each row."""
    return StructType([*schema, StructField("run_no", IntegerType())])
