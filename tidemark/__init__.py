"""Read growing tables incrementally with Spark, using a monotonically increasing offset column."""

from tidemark.errors import (
    BadPayloadError,
    DataLossError,
    DefinitionError,
    ForeignBatchError,
    TidemarkError,
)
from tidemark.offsets.ranges import Batch, Bounds, OffsetRange
from tidemark.sinks.database import DatabaseSink
from tidemark.sinks.files import BatchFolders, StreamFolder
from tidemark.sources.datasource import register
from tidemark.storage import releasing_intermediates
from tidemark.streaming.runs import catch_up, run_once
from tidemark.streaming.sync import sync_tables
from tidemark.streaming.table_stream import TableStream

__all__ = [
    "BadPayloadError",
    "Batch",
    "BatchFolders",
    "Bounds",
    "DataLossError",
    "DatabaseSink",
    "DefinitionError",
    "ForeignBatchError",
    "OffsetRange",
    "StreamFolder",
    "TableStream",
    "TidemarkError",
    "catch_up",
    "register",
    "releasing_intermediates",
    "run_once",
    "sync_tables",
]
