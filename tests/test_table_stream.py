"""Tests for TableStream batch delivery: startup, restarts, source growth and data loss."""

import time
from pathlib import Path

import pytest

from tests.support import RecordingSink, create_ids_df, collect_sorted_values
from tidemark import (
    BatchFolders,
    DataLossError,
    DefinitionError,
    TableStream,
    sync_tables,
)
from tidemark.operators.offset_logs import compare_with_previous
from tidemark.streaming.merging import InsertNewKeys
from tidemark.streaming.runs import running


class GrowingTable:
    """A Parquet table of ids whose streams all share one checkpoint."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.path = str(folder / "a table")
        self.checkpoint = str(folder / "its checkpoint")
        self.append()

    def append(self, *ids):
        create_ids_df(self.spark, ids).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def replace(self, *ids):
        create_ids_df(self.spark, ids).write.mode("overwrite").parquet(self.path)

    def stream(self, **options):
        return TableStream(self.spark, path=self.path, offsetColumn="id", **options)

    def catch_up(self, **options):
        sink = RecordingSink()
        self.stream(**options).catch_up(sink, self.checkpoint)
        return sink.batches


@pytest.fixture
def table(spark, tmp_path):
    return GrowingTable(spark, tmp_path)


def test_empty_table_yields_no_batches_and_late_rows_are_skipped(table):
    assert table.catch_up(startingOffset="latest") == {}
    table.append(1, 5, None)
    assert table.catch_up(startingOffset="latest") == {0: [1, 5]}
    table.append(3, 5, 6)
    assert table.catch_up() == {1: [6]}
    assert table.catch_up() == {}


def test_gaps_yield_empty_batches_and_rows_appended_mid_run_are_read(table):
    table.append(1, 2, 8)
    sink = RecordingSink()

    def record_and_append_once(batch_df, batch):
        sink(batch_df, batch)
        if batch.number == 0:
            table.append(10)

    table.stream(maxTriggerOffsetRange=3).catch_up(
        record_and_append_once, table.checkpoint
    )
    assert sink.batches == {0: [1, 2], 1: [], 2: [8, 10]}


def test_catch_up_terminates_when_table_grows_during_every_batch(table):
    table.append(1)
    stream = table.stream()
    batches = stream.catch_up(
        lambda _, batch: table.append(batch.end + 1), table.checkpoint
    )
    assert [batch.end for batch in batches] == [1]
    assert table.catch_up() == {1: [2]}


def test_data_loss_fails_stream_until_source_reaches_committed_offset(table):
    table.append(1, 2, 3)
    table.catch_up()
    table.replace(1, 2)
    with pytest.raises(
        DataLossError, match="newest offset 2 is below the committed end 3"
    ):
        table.catch_up()
    table.replace()
    with pytest.raises(DataLossError, match="no offset is left"):
        table.catch_up()
    table.replace(3, 4)
    assert table.catch_up() == {1: [4]}


def test_checkpoint_rejects_different_offset_column(spark, sample_path, tmp_path):
    TableStream(spark, path=sample_path, offsetColumn="id").run_once(
        RecordingSink(), str(tmp_path)
    )
    with pytest.raises(DefinitionError, match="cannot go on by day"):
        TableStream(spark, path=sample_path, offsetColumn="day").run_once(
            RecordingSink(), str(tmp_path)
        )


def test_processing_time_trigger_keeps_polling_without_skipping_batch_numbers(table):
    sink = RecordingSink()
    with running(
        table.stream().start(sink, table.checkpoint, "50 milliseconds")
    ) as query:
        for new_id in (1, 2):
            table.append(new_id)
            deadline = time.monotonic() + 60
            while new_id not in sink.ids and time.monotonic() < deadline:
                query.awaitTermination(0.05)
    assert sink.batches == {0: [1], 1: [2]}
    table.append(3)
    assert {**sink.batches, **table.catch_up()} == {0: [1], 1: [2], 2: [3]}


@pytest.mark.parametrize("count_rows", [False, True])
def test_trigger_delivers_available_rows_and_idle_trigger_logs_no_offsets(
    table, count_rows
):
    table.append(1)
    stream, sink = table.stream(), RecordingSink()
    with running(
        stream.start(sink, table.checkpoint, "20 milliseconds", count_rows)
    ) as query:
        query.processAllAvailable()
        table.append(2, 3)
        for _ in range(3):
            query.processAllAvailable()
        num_input_rows = sum(progress.numInputRows for progress in query.recentProgress)
    assert sink.batches == {0: [1], 1: [2, 3]}
    assert sorted(
        path.name for path in Path(table.checkpoint).glob("offsets/[0-9]*")
    ) == ["0", "1"]
    assert num_input_rows == 3 * count_rows


def test_source_query_is_evaluated_once_for_multiple_batches(spark, table):
    table.append(*range(1, 10))
    query = f"SELECT id FROM parquet.`{table.path}` WHERE id <> 5"
    stream = TableStream(spark, query=query, offsetColumn="id", maxTriggerOffsetRange=2)
    sink = RecordingSink()

    def overwrite_source_and_record(batch_df, batch):
        table.replace(-1)
        sink(batch_df, batch)

    stream.catch_up(overwrite_source_and_record, table.checkpoint)
    assert sink.batches == {0: [1, 2, 3], 1: [4], 2: [6, 7], 3: [8, 9]}


def test_lookback_recovers_late_rows_without_newer_offsets(spark, table, tmp_path):
    stream = table.stream(lookback=3)
    target = BatchFolders(spark, str(tmp_path / "target"), stream.schema)
    for new_ids in ([1, 10], [7, 8], [9, 11]):
        table.append(*new_ids)
        stream.catch_up(InsertNewKeys(target, "id", "id"), table.checkpoint)
    assert collect_sorted_values(target.read()) == [1, 8, 9, 10, 11]


def test_catalog_table_is_read_incrementally(spark, tmp_path):
    create_ids_df(spark, [1]).write.saveAsTable("followed_ids")
    stream = TableStream(spark, dbtable="followed_ids", offsetColumn="id")
    sink = RecordingSink()
    stream.catch_up(sink, str(tmp_path))
    create_ids_df(spark, [2]).write.insertInto("followed_ids")
    stream.catch_up(sink, str(tmp_path))
    assert sink.batches == {0: [1], 1: [2]}


def test_sync_copies_nothing_if_any_definition_is_invalid(spark, sample_path, tmp_path):
    definitions = [
        {"name": "good", "path": sample_path, "offsetColumn": "id"},
        {"name": "text", "path": sample_path, "offsetColumn": "label"},
        {"name": "../outside", "path": sample_path, "offsetColumn": "id"},
        {"name": "gone", "path": str(tmp_path / "absent"), "offsetColumn": "id"},
        {"name": "doubled", "path": sample_path, "offsetColumn": "id", "lookback": 1},
    ]
    with pytest.raises(
        DefinitionError, match=r"(?s)text: .*outside.*gone: .*doubled: "
    ):
        sync_tables(spark, definitions, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
