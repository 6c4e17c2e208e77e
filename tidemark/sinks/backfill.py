"""Backfill a target in a single job instead of one streaming job per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.errors import ForeignBatchError
from tidemark.functions.basics import literal_table
from tidemark.offsets.axes import get_column_axis
from tidemark.offsets.ranges import Batch, OffsetRange, encode_offset
from tidemark.plans.bounds import measure_bounds
from tidemark.plans.windows import measure_grid
from tidemark.session import run_concurrently
from tidemark.sinks.files import BATCH_NO, BatchFolders
from tidemark.storage import Folder

# Streaming batches are numbered from 0, so the snapshot cannot collide with them.
SNAPSHOT_BATCH = -1


def backfill_windows(
    df: DataFrame, offset_column: str, step: str, path: str
) -> DataFrame:
    """Write rows partitioned by the `batch_no` that a stream with range `step` would assign.

    The output is a `BatchFolders` table, and a stream can resume from its `last_mark`. Rows with
    no valid offset go to the null `batch_no` partition. Any previous backfill is moved aside, and
    a directory that a stream has written to is rejected. Returns all rows, read back from `path`.
    """
    spark = df.sparkSession
    grid = measure_grid(df, offset_column, step)
    folder = Folder(spark, path)
    target = BatchFolders(spark, path, df.schema)
    if "checkpoint" in (target.last_mark() or {}):
        raise ForeignBatchError(f"{path} holds the batches of a stream")
    for partition_dir in folder.matching(f"{BATCH_NO}=*"):
        folder.set_aside(partition_dir)
    # Rebalance so backdated rows don't produce one small file per task in every old window.
    batched_df = grid.assign(df, offset_column, BATCH_NO).hint("rebalance", BATCH_NO)
    batched_df.write.mode("append").partitionBy(BATCH_NO).parquet(path)

    def commit_window(window: tuple) -> None:
        batch_no, end = window
        batch = Batch(
            batch_no, OffsetRange(None, end if isinstance(end, float) else int(end))
        )
        target.finish(batch_no, encode_offset(offset_column, grid.axis, batch))

    batch_nos = [
        [int(name.partition("=")[2])] for name in folder.matching(f"{BATCH_NO}=[0-9]*")
    ]
    windows_df = literal_table(spark, batch_nos, "number bigint")
    run_concurrently(
        spark,
        commit_window,
        windows_df.select("number", grid.edge(col("number") + 1)).collect(),
    )
    return spark.read.schema(batched_df.schema).parquet(path)


def seed_with_snapshot(
    df: DataFrame, offset_column: str, target: BatchFolders
) -> str | None:
    """Write an initial snapshot to the target and return the offset for a stream's `startAfter`.

    The offset is computed from the written data, so the stream picks up rows that arrive during
    the copy. It is stored in the snapshot's metadata, and later calls return it without recopying.
    """
    if target.note(SNAPSHOT_BATCH) is None:
        target.write(df, SNAPSHOT_BATCH)
        bounds = measure_bounds(target.read([SNAPSHOT_BATCH]), offset_column)
        max_offset = (
            get_column_axis(df.schema, offset_column).format(bounds.newest)
            if bounds
            else None
        )
        target.annotate(SNAPSHOT_BATCH, hand_over=max_offset)
    return target.note(SNAPSHOT_BATCH)["hand_over"]
