"""Readers for the Spark checkpoint logs of table streams."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    split,
    when,
)

from tidemark.storage import Folder

# An offset log file has a version line, a batch metadata line, and then one line per source.
_HEADER_LINES = 2

_ENTRY_SCHEMA = "column string, type string, batch bigint, end string"


class Checkpoint:
    """The checkpoint of a query whose first source is a table stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._id: str | None = None

    def entry(self, micro_batch_id: int) -> dict:
        """Return the offset that was logged before this micro-batch reached the sink."""
        lines = self.folder.read_text(f"offsets/{micro_batch_id}").splitlines()
        return json.loads(lines[_HEADER_LINES])

    def mark(self, micro_batch_id: int) -> dict:
        """Return the logged offset and checkpoint ID. Only a replay produces the same marker."""
        self._id = self._id or json.loads(self.folder.read_text("metadata"))["id"]
        return {**self.entry(micro_batch_id), "checkpoint": self._id}

    def last_logged(self) -> dict | None:
        """Return the latest offset log entry, committed or not."""
        return self._last_in("offsets")

    def last_committed(self) -> dict | None:
        """Return the offset log entry of the latest committed batch."""
        return self._last_in("commits")

    def _last_in(self, log: str) -> dict | None:
        batch_ids = [
            int(name.rpartition("/")[2])
            for name in self.folder.matching(f"{log}/[0-9]*")
        ]
        return self.entry(max(batch_ids)) if batch_ids else None


def read_offset_log(spark: SparkSession, checkpoints: Sequence[str]) -> DataFrame:
    """Read the retained batches of multiple checkpoints into one DataFrame for auditing.

    Paths may be globs. `stream_id` is the checkpoint directory, followed by `#` and the source
    index for every source except a query's first.
    """
    files_df = spark.read.text(
        [f"{path}/{{offsets,commits}}" for path in checkpoints], wholetext=True
    )
    pattern = r"\A(.*)/(offsets|commits)/([0-9]+)\z"
    folder, log, batch_id = (
        regexp_extract("_metadata.file_path", pattern, n) for n in (1, 2, 3)
    )
    written_at = col("_metadata.file_modification_time")
    batches_df = files_df.groupBy(folder.alias("folder"), batch_id).agg(
        F.max(when(log == "offsets", col("value"))).alias("text"),
        F.max(when(log == "offsets", written_at)).alias("logged_at"),
        F.max(when(log == "commits", written_at)).alias("committed_at"),
    )
    lines_df = batches_df.select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    source_index = col("line_no") - _HEADER_LINES
    entry = col("entry")
    return (
        lines_df.filter(source_index >= 0)
        .withColumn("entry", from_json("line", _ENTRY_SCHEMA))
        .filter(entry["batch"].isNotNull())
        .select(
            concat_ws("#", "folder", nullif(source_index, lit(0))).alias("stream_id"),
            entry["batch"].alias("batch_no"),
            entry["column"].alias("offset_column"),
            entry["type"].alias("offset_type"),
            entry["end"].alias("end_offset"),
            "logged_at",
            "committed_at",
        )
    )
