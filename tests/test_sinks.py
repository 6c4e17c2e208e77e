"""Test that sinks handle replayed batches idempotently and retain the data they replace."""

import pytest

from tests.support import create_ids_df, collect_sorted_values
from tidemark import BatchFolders, ForeignBatchError, TableStream
from tidemark.sinks.backfill import backfill_windows, seed_with_snapshot
from tidemark.storage import (
    Folder,
    materialize,
    generate_unique_path,
    releasing_intermediates,
)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_batch_folders_round_trip_all_values(spark, sample, tmp_path, file_format):
    target = BatchFolders(spark, str(tmp_path), sample.schema, file_format)
    assert target.read().drop("batch_no").dtypes == sample.dtypes
    target.write(sample, 0)
    copied_df = target.read().drop("batch_no")
    assert copied_df.count() == sample.count() and copied_df.exceptAll(sample).isEmpty()


def test_replayed_batch_supersedes_first_attempt_for_all_readers(spark, tmp_path):
    target = BatchFolders(spark, str(tmp_path), create_ids_df(spark, []).schema)
    for batch_no, ids in ((0, [1]), (1, [2, 3]), (1, [2, 4])):
        target.write(create_ids_df(spark, ids), batch_no)
    assert (
        collect_sorted_values(target.read())
        == collect_sorted_values(spark.read.parquet(str(tmp_path)))
        == [1, 2, 4]
    )
    (superseded_path,) = tmp_path.glob("_superseded/*/batch_no=1")
    assert collect_sorted_values(spark.read.parquet(str(superseded_path))) == [2, 3]


def test_new_checkpoint_cannot_overwrite_committed_batches_but_can_resume(
    spark, tmp_path
):
    target = BatchFolders(spark, str(tmp_path / "rows"))
    TableStream.over(spark.range(1, 21), offsetColumn="id").catch_up(
        target, str(tmp_path / "lost")
    )
    new_stream = TableStream.over(spark.range(1, 23), offsetColumn="id", startAfter=20)
    with pytest.raises(ForeignBatchError, match="batch 0"):
        new_stream.catch_up(target, str(tmp_path / "careless"))
    new_stream.after(target.last_mark()).catch_up(target, str(tmp_path / "new"))
    assert collect_sorted_values(target.read()) == list(range(1, 23))


def test_backfill_is_read_as_batches_and_stream_resumes_after_it(spark, tmp_path):
    path = str(tmp_path / "rows")
    backfill_windows(create_ids_df(spark, [*range(1, 11), 30, None]), "id", "4", path)
    target = BatchFolders(spark, path)
    assert (target.numbers(), target.read().count()) == ([0, 1, 2, 7], 11)
    stream = TableStream.over(
        create_ids_df(spark, [*range(1, 11), 30, 31, 32]), offsetColumn="id"
    )
    stream.after(target.last_mark()).catch_up(target, str(tmp_path / "checkpoint"))
    assert collect_sorted_values(target.read()) == [*range(1, 11), 30, 31, 32]
    with pytest.raises(ForeignBatchError):
        backfill_windows(create_ids_df(spark, [1]), "id", "4", path)


def test_only_intermediates_created_inside_context_are_released(spark):
    def exists(df):
        return Folder(spark, df.inputFiles()[0]).exists("")

    outer_df = materialize(spark.range(3), "earlier")
    with releasing_intermediates():
        inner_df = materialize(outer_df, "inner")
        assert exists(inner_df)
    assert exists(outer_df) and not exists(inner_df)


def test_batch_folder_without_success_marker_is_ignored(spark, tmp_path):
    target = BatchFolders(spark, str(tmp_path), create_ids_df(spark, []).schema)
    writer = create_ids_df(spark, [1]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(tmp_path / "batch_no=0"))
    assert target.numbers() == []


def test_backfill_is_idempotent(sample, tmp_path):
    for _ in range(2):
        written_df = backfill_windows(sample, "instant", "P1D", str(tmp_path))
        batch_numbers = [row.batch_no for row in written_df.orderBy("id").collect()]
        assert batch_numbers == [0, 0, 0, 0, 1, 4, None, None]
    assert len(list(tmp_path.glob("batch_no=*"))) == 4


def test_snapshot_is_taken_once_and_keeps_its_resume_offset(spark, tmp_path):
    target = BatchFolders(spark, str(tmp_path), create_ids_df(spark, []).schema)
    assert seed_with_snapshot(create_ids_df(spark, [1, 5, None]), "id", target) == "5"
    assert seed_with_snapshot(create_ids_df(spark, [1, 5, 9]), "id", target) == "5"
    assert target.read().count() == 3


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_uri, second_uri = (
        Folder(spark, generate_unique_path(spark, "scratch")).uri for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_uri != second_uri and first_uri.startswith(
        Folder(spark, checkpoint_dir).uri
    )
