"""Handle streaming source requests that need the session's Spark readers.

The session infers schemas, computes offset bounds and stages each batch as Parquet files for the
source's tasks. This lets a stream use any source that Spark can read, with the same semantics.
"""

from __future__ import annotations

import atexit
import os
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.basics import named
from tidemark.offsets.axes import Position
from tidemark.offsets.ranges import OffsetRange
from tidemark.session import is_small
from tidemark.sources.mailbox import Mailbox
from tidemark.sources.options import SHARED_RELATION, StreamOptions
from tidemark.sources.relations import Relation, open_relation
from tidemark.storage import ScratchFolder, generate_unique_path

_ROWS_PER_SMALL_FILE = 20_000


@dataclass
class _ReaderState:
    """Per-query state: planner PID, relation, schema and the current batch's staging folder."""

    process: int
    relation: Relation
    schema: StructType
    landed: ScratchFolder | None = None


class Relay:
    """Serves requests from a session's streaming sources until the session stops."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._loans: dict[str, Callable[[], Relation]] = {}
        self._readings: dict[str, _ReaderState] = {}
        self.mailbox = Mailbox(generate_unique_path(spark, "mailbox"))
        args = self._is_open, self._answer
        threading.Thread(
            target=self.mailbox.answer_while, args=args, daemon=True
        ).start()
        atexit.register(lambda: self._is_open() and self._forget_ended_queries())

    def lend(self, get_relation: Callable[[], Relation]) -> str:
        """Register a provider of an open relation and return its ID for `SHARED_RELATION`."""
        shared_id = uuid.uuid4().hex
        self._loans[shared_id] = get_relation
        return shared_id

    @contextmanager
    def lending(self, relation: Relation) -> Iterator[str]:
        """Share a relation with queries for the duration of the block, yielding its ID."""
        shared_id = self.lend(lambda: relation)
        try:
            yield shared_id
        finally:
            del self._loans[shared_id]

    def _is_open(self) -> bool:
        return self._spark.sparkContext._jsc is not None

    def _answer(self, action: str, **kwargs: object) -> object:
        handlers = {
            "describe": self._describe,
            "open": self._open,
            "bounds": self._bounds,
            "land": self._land,
            "discard": self._discard,
        }
        return handlers[action](**kwargs)

    def _describe(self, options: dict[str, str]) -> dict:
        opts = StreamOptions(options)
        return opts.stream_schema(open_relation(self._spark, opts).schema).jsonValue()

    def _open(self, options: dict[str, str], schema: dict, process: int) -> str:
        self._forget_ended_queries()
        opts = StreamOptions(options)
        declared = StructType.fromJson(schema)
        shared_id = opts.get(SHARED_RELATION)
        reader_id = uuid.uuid4().hex
        relation = (
            self._loans[shared_id]()
            if shared_id
            else open_relation(self._spark, opts, declared)
        )
        validated_schema = opts.stream_schema(relation.schema, declared)
        self._readings[reader_id] = _ReaderState(process, relation, validated_schema)
        return reader_id

    def _bounds(self, reading: str, passed: Position | None) -> tuple | None:
        bounds = self._readings[reading].relation.bounds(passed)
        return bounds and astuple(bounds)

    def _land(self, reading: str, low: Position | None, high: Position) -> list[str]:
        """Stage an offset range as Parquet files and return their paths.

        Only the latest batch is kept, since batches run sequentially and replays are staged again.
        """
        self._discard(reading)
        state = self._readings[reading]
        state.landed = folder = ScratchFolder(self._spark, "landed")
        columns = (named(name).alias(name) for name in state.schema.names)
        batch_df = state.relation.read(OffsetRange(low, high)).select(*columns)
        # Each file becomes a task, so split small inputs into more files to increase parallelism.
        write_options = (
            {"maxRecordsPerFile": _ROWS_PER_SMALL_FILE} if is_small(batch_df) else {}
        )
        batch_df.write.options(**write_options).parquet(folder.uri)
        return [f"{folder.uri}/{name}" for name in folder.matching("*.parquet")]

    def _discard(self, reading: str) -> None:
        if staging_folder := self._readings[reading].landed:
            staging_folder.discard()

    def _forget_ended_queries(self) -> None:
        """Clean up readers whose process has exited, since Spark terminates it without notice."""
        for reader_id, state in self._readings.copy().items():
            exited = not _is_process_running(state.process) and self._readings.pop(
                reader_id, None
            )
            if exited and state.landed:
                state.landed.discard()


def _is_process_running(pid: int) -> bool:
    try:
        # Signal 0 is a harmless liveness check only on POSIX.
        if os.name == "posix":
            os.kill(pid, 0)
    except OSError:
        return False
    return True
