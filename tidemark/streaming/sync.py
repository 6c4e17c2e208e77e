"""Incremental sync of multiple tables from a single entry point."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import DefinitionError
from tidemark.offsets.ranges import Batch, OffsetRange
from tidemark.session import run_concurrently
from tidemark.sinks.files import BatchFolders
from tidemark.streaming.checkpoints import Checkpoint
from tidemark.streaming.table_stream import TableStream

NAME = "name"


class SyncResult(NamedTuple):
    """The number of rows that one sync added to a target table, and its total row count."""

    name: str
    n_added: int
    n_total: int


class SyncStatus(NamedTuple):
    """A table's committed offset, latest source offset, and number of rows still to sync."""

    name: str
    committed: str | None
    newest: str | None
    n_pending: int


def sync_tables(
    spark: SparkSession, definitions: Sequence[Mapping[str, object]], root: str
) -> list[SyncResult]:
    """Sync all defined tables concurrently, each into `<root>/<name>/rows`.

    A definition contains a `name` and stream options. All are validated before any rows are copied.
    Each table has its own checkpoint, so a failure in one does not block the others.
    """
    streams = _build_validated_streams(spark, definitions)
    return run_concurrently(
        spark, lambda name: _sync_table(name, streams[name], f"{root}/{name}"), streams
    )


def get_sync_status(
    spark: SparkSession, definitions: Sequence[Mapping[str, object]], root: str
) -> list[SyncStatus]:
    """Return the status of each table that `sync_tables` maintains under `root`. Read-only."""
    streams = _build_validated_streams(spark, definitions)
    return run_concurrently(
        spark,
        lambda name: _get_table_status(name, streams[name], f"{root}/{name}"),
        streams,
    )


def _build_validated_streams(
    spark: SparkSession, definitions: Sequence[Mapping[str, object]]
) -> dict[str, TableStream]:
    streams, errors = {}, []
    for definition in definitions:
        options = dict(definition)
        name = str(options.pop(NAME, ""))
        if not re.fullmatch(r"\w[\w.-]*", name) or name in streams:
            errors.append(
                f"{name!r}: each table needs its own {NAME} that can be a folder's"
            )
            continue
        try:
            streams[name] = TableStream(spark, **options)
            streams[name].require_each_row_once()
        except (DefinitionError, AnalysisException) as exc:
            errors.append(f"{name}: {exc}")
    if errors:
        raise DefinitionError("; ".join(errors))
    return streams


def _sync_table(name: str, stream: TableStream, folder: str) -> SyncResult:
    """Sync one table, storing a running row count per batch to avoid recounting the target."""
    target = BatchFolders(stream.spark, f"{folder}/rows", stream.schema)
    checkpoint = Checkpoint(stream.spark, f"{folder}/checkpoint")

    def write_and_count(df: DataFrame, batch: Batch) -> None:
        target(df, batch)
        previous_total = target.note(batch.number - 1)["n_total"] if batch.number else 0
        target.annotate(
            batch.number, n_total=previous_total + target.read([batch.number]).count()
        )

    def get_committed_row_count() -> int:
        batch = stream.batch_in(checkpoint.last_committed())
        return target.note(batch.number)["n_total"] if batch else 0

    count_before = get_committed_row_count()
    stream.catch_up(write_and_count, checkpoint.folder.uri)
    count_after = get_committed_row_count()
    return SyncResult(name, count_after - count_before, count_after)


def _get_table_status(name: str, stream: TableStream, folder: str) -> SyncStatus:
    batch = stream.batch_in(
        Checkpoint(stream.spark, f"{folder}/checkpoint").last_committed()
    )
    end = batch.end if batch else None
    committed_offset = stream.axis.format(end) if batch else None
    bounds = stream.bounds(end)
    if bounds is None:
        return SyncStatus(name, committed_offset, None, 0)
    pending_df = stream.read(OffsetRange(end, bounds.newest))
    return SyncStatus(
        name, committed_offset, stream.axis.format(bounds.newest), pending_df.count()
    )
