"""File sinks: Spark's built-in sink for streaming DataFrames and a per-batch sink for TableStream."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.errors import ForeignBatchError
from tidemark.functions.basics import empty_table
from tidemark.functions.json_write import LOSSLESS_JSON_OPTIONS
from tidemark.offsets.ranges import Batch
from tidemark.storage import Folder

BATCH_NO = "batch_no"

_MARKER_FILE = "_mark.json"
_METADATA_FILE = "_note.json"
_SUCCESS_FILE = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _format_options(file_format: str) -> dict[str, str]:
    return LOSSLESS_JSON_OPTIONS if file_format == "json" else {}


class StreamFolder:
    """Spark's exactly-once file sink for a streaming DataFrame, configured for lossless JSON."""

    def __init__(self, stream_df: DataFrame, path: str, file_format: str = "parquet"):
        self._frame = stream_df
        self._path = path
        self._format = file_format

    def writer(self, checkpoint_path: str) -> DataStreamWriter:
        """Return a ready-to-start writer that appends the stream to the output directory."""
        writer = self._frame.writeStream.outputMode("append").format(self._format)
        options = _format_options(self._format)
        return writer.options(
            path=self._path, checkpointLocation=checkpoint_path, **options
        )

    def read(self) -> DataFrame:
        """Read the committed rows using the stream's schema."""
        reader = self._frame.sparkSession.read.format(self._format).schema(
            self._frame.schema
        )
        return reader.options(**_format_options(self._format)).load(self._path)


def require_replay(
    batch_no: int, committed_marker: dict | None, marker: dict | None
) -> None:
    """Raise unless the incoming batch is a replay of the committed one from the same checkpoint."""
    if committed_marker != marker:
        raise ForeignBatchError(
            f"the sink's batch {batch_no} came from {committed_marker}, not from {marker}; to go on from there, "
            "run stream.after(sink.last_mark()) under a new checkpoint"
        )


class BatchFolders:
    """A table with one `batch_no=N` partition per batch, readable by any Spark reader.

    A replayed batch replaces its previous attempt, which is moved aside. Any other batch that
    reuses a committed batch number is rejected. If `schema` is omitted, the batch schemas are
    merged by column name, so the source can add and drop columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType([*(schema or ()), StructField(BATCH_NO, LongType())])
        self._is_declared = schema is not None
        self._format = file_format

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        if batch.previous_end is None:
            # A new stream's first batch number may be unused even though later ones are committed.
            for later_batch_no in (
                batch_no for batch_no in self.numbers() if batch_no > batch.number
            ):
                require_replay(later_batch_no, self.mark(later_batch_no), batch.mark)
        self.write(df, batch.number, batch.mark)

    def write(self, df: DataFrame, batch_no: int, marker: dict | None = None) -> None:
        """Write `df` to a batch's partition, replacing any previous attempt."""
        batch_dir = f"{BATCH_NO}={batch_no}"
        if self.is_finished(batch_no):
            require_replay(batch_no, self.mark(batch_no), marker)
        self._folder.set_aside(batch_dir)
        self._folder.write_text(f"{batch_dir}/{_MARKER_FILE}", json.dumps(marker))
        writer = (
            df.write.mode("append")
            .format(self._format)
            .option(_SUCCESS_MARKER_OPTION, True)
        )
        writer.options(**_format_options(self._format)).save(
            f"{self._folder.uri}/{batch_dir}"
        )

    def finish(self, batch_no: int, marker: dict) -> None:
        """Commit a batch whose partition was populated by another writer."""
        self._folder.write_text(
            f"{BATCH_NO}={batch_no}/{_MARKER_FILE}", json.dumps(marker)
        )
        self._folder.write_text(f"{BATCH_NO}={batch_no}/{_SUCCESS_FILE}", "")

    def reopen(self, batch_no: int) -> None:
        """Mark a batch as uncommitted, so reads skip it and any batch can overwrite it."""
        self._folder.set_aside(f"{BATCH_NO}={batch_no}/{_SUCCESS_FILE}")

    def mark(self, batch_no: int) -> dict | None:
        """Return a batch's marker, which records its checkpoint and offset range."""
        return self._read_json(batch_no, _MARKER_FILE)

    def last_mark(self) -> dict | None:
        """Return the marker of the latest committed batch, for use with `TableStream.after`."""
        batch_nos = self.numbers()
        return self.mark(batch_nos[-1]) if batch_nos else None

    def annotate(self, batch_no: int, **metadata: object) -> None:
        """Store JSON metadata with a written batch for later batches and runs to read."""
        self._folder.write_text(
            f"{BATCH_NO}={batch_no}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def note(self, batch_no: int) -> dict | None:
        """Return the metadata stored with a batch, if any."""
        return self._read_json(batch_no, _METADATA_FILE)

    def is_finished(self, batch_no: int) -> bool:
        """Return whether a batch has been committed."""
        return self._folder.exists(f"{BATCH_NO}={batch_no}/{_SUCCESS_FILE}")

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        paths = self._folder.matching(f"{BATCH_NO}=*/{_SUCCESS_FILE}")
        return sorted(int(path.partition("/")[0].partition("=")[2]) for path in paths)

    def size(self, batch_nos: Iterable[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            self._folder.size(f"{BATCH_NO}={batch_no}") for batch_no in batch_nos
        )

    def read(self, batch_nos: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (by default, all committed ones) with their `batch_no` column."""
        batch_nos = self.numbers() if batch_nos is None else batch_nos
        paths = [f"{self._folder.uri}/{BATCH_NO}={batch_no}" for batch_no in batch_nos]
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.format(self._format).options(
            **_format_options(self._format)
        )
        if self._is_declared:
            return reader.load(paths, schema=self._schema, basePath=self._folder.uri)
        merged_df = reader.load(paths, mergeSchema=True, basePath=self._folder.uri)
        return merged_df.withColumn(BATCH_NO, merged_df[BATCH_NO].cast(LongType()))

    def _read_json(self, batch_no: int, filename: str) -> dict | None:
        path = f"{BATCH_NO}={batch_no}/{filename}"
        return (
            json.loads(self._folder.read_text(path))
            if self._folder.exists(path)
            else None
        )
