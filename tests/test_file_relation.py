"""Tests that file streams compute each file's bounds once and prune files outside a batch."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    SAMPLE_OFFSETS,
    create_ids_df,
    collect_row_counts,
    collect_sorted_values,
)
from tidemark import (
    Bounds,
    DefinitionError,
    OffsetRange,
    StreamFolder,
    TableStream,
    catch_up,
)
from tidemark.plans.bounds import measure_all_bounds
from tidemark.session import temporary_settings
from tidemark.sources import relations


@pytest.fixture
def folder(tmp_path):
    """Create a table directory whose name needs escaping in URIs and SQL."""
    path = tmp_path / "l'été 100% #1"
    path.mkdir()
    return path


def write_ids(path, *ids):
    pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), path)


@pytest.fixture
def opened(monkeypatch):
    """Record the non-null IDs read by each bounds scan."""
    scans = []
    original_measure = relations.measure_files

    def record_and_measure(df, column):
        scans.append(collect_sorted_values(df.dropna()))
        return original_measure(df, column)

    monkeypatch.setattr(relations, "measure_files", record_and_measure)
    return scans


def test_file_bounds_match_full_scan(spark, sample, sample_path):
    actual = {
        column: TableStream(spark, path=sample_path, offsetColumn=column).bounds()
        for column in SAMPLE_OFFSETS
    }
    assert actual == measure_all_bounds(sample, SAMPLE_OFFSETS)


def test_poll_reads_only_new_and_modified_files(spark, folder, opened):
    write_ids(folder / "a", 1, 2)
    write_ids(folder / "nulls", None)
    stream = TableStream(spark, path=folder, offsetColumn="id")
    assert stream.bounds() == stream.bounds() == Bounds(1, 2)
    write_ids(folder / "b", 3, 9)
    assert stream.bounds() == Bounds(1, 9)
    write_ids(folder / "b", 3, 4)
    assert stream.bounds() == Bounds(1, 4)
    (folder / "a").rename(folder / "_archived")
    assert stream.bounds() == Bounds(3, 4)
    assert opened == [[1, 2], [], [3, 9], [3, 4], []]


def test_resumed_stream_skips_history_in_bounds_scan_but_can_read_it(
    spark, folder, opened
):
    for name, ids in {"a": (1, 2), "b": (3, 6), "c": (7, 8)}.items():
        write_ids(folder / name, *ids)
    stream = TableStream(spark, path=folder, offsetColumn="id")
    assert stream.bounds(passed=5).newest == stream.bounds(passed=7).newest == 8
    assert opened == [[6, 7, 8], []]
    assert collect_sorted_values(stream.read(OffsetRange(5, 7))) == [6, 7]
    assert collect_sorted_values(stream.read(OffsetRange(1, 5))) == [2, 3]
    assert stream.bounds() == Bounds(1, 8)
    assert (
        TableStream(spark, path=folder, offsetColumn="id").bounds(passed=9).newest == 8
    )


def copy_streaming_df(stream_df, folder):
    target = StreamFolder(stream_df, str(folder / "copy"))
    catch_up(target.writer(str(folder / "checkpoint")))
    return target.read()


def test_streaming_df_reads_existing_and_new_files_without_statistics(
    spark, sample, folder, tmp_path
):
    with temporary_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        sample.filter("id <= 3").write.mode("append").parquet(str(folder))
        stream_df = TableStream(spark, path=folder, offsetColumn="instant").frame()
        sample.filter("id > 3").write.mode("append").parquet(str(folder))
        copied_df = copy_streaming_df(stream_df, tmp_path)
    assert collect_row_counts(copied_df) == collect_row_counts(sample.filter("id <= 6"))


def test_streaming_df_ignores_uncommitted_file_sink_output(spark, folder, tmp_path):
    write_ids(folder / "a", 1, 2)
    copy_streaming_df(
        TableStream(spark, path=folder, offsetColumn="id").frame(), tmp_path / "first"
    )
    write_ids(tmp_path / "first" / "copy" / "part-orphan.parquet", 2, 3)
    reader = spark.readStream.format("tidemark").option("offsetColumn", "id")
    stream_df = reader.load(str(tmp_path / "first" / "copy"))
    assert collect_sorted_values(copy_streaming_df(stream_df, tmp_path / "second")) == [
        1,
        2,
    ]


def test_new_file_is_discovered_despite_older_modification_time(spark, folder):
    write_ids(folder / "_unfinished", 5)
    write_ids(folder / "a", 1)
    stream = TableStream(spark, path=folder, offsetColumn="id")
    assert stream.bounds() == Bounds(1, 1)
    (folder / "_unfinished").rename(folder / "b")
    assert stream.bounds() == Bounds(1, 5)


@pytest.mark.parametrize(("max_named", "tasks"), [(10, 2), (1, 4)])
def test_batch_prunes_files_outside_offset_range(
    spark, folder, monkeypatch, max_named, tasks
):
    monkeypatch.setattr(relations, "MAX_NAMED_FILES", max_named)
    for name, ids in {"a": (1, 2), "b": (3, 4), "c": (4, 6), "d": (7, 8)}.items():
        write_ids(folder / name, *ids)
    stream = TableStream(spark, path=folder, offsetColumn="id")
    assert collect_sorted_values(stream.read(OffsetRange(2, 5))) == [3, 4, 4]
    stream.bounds()
    df = stream.read(OffsetRange(2, 5))
    assert collect_sorted_values(df) == [3, 4, 4]
    assert df.rdd.getNumPartitions() == min(
        tasks, spark.sparkContext.defaultParallelism
    )
    assert stream.read(OffsetRange(8, 20)).rdd.getNumPartitions() == 0


def test_partition_column_can_be_offset_column(spark, sample, folder):
    sample.write.partitionBy("day").parquet(str(folder), mode="append")
    stream = TableStream(spark, path=folder, offsetColumn="day")
    offset_range = OffsetRange.parse(stream.axis, "2025-03-08", "2025-03-09")
    assert (
        stream.axis.format(stream.bounds(passed=offset_range.low).newest)
        == "2025-03-13"
    )
    assert collect_sorted_values(stream.read(offset_range)) == [3, 4, 5]


def test_where_option_filters_rows_and_bounds(spark, folder, tmp_path):
    write_ids(folder / "a", 1, 2, 3, 4, 5)
    stream = TableStream(spark, path=folder, offsetColumn="id", where="id IN (2, 4)")
    assert stream.bounds() == Bounds(2, 4)
    assert collect_sorted_values(stream.read(OffsetRange(None, 9))) == [2, 4]
    assert collect_sorted_values(copy_streaming_df(stream.frame(), tmp_path)) == [2, 4]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_explicit_schema_allows_empty_source_directory(spark, folder, file_format):
    options = {"path": folder, "format": file_format, "offsetColumn": "id"}
    with pytest.raises(AnalysisException):
        TableStream(spark, **options)
    stream = TableStream(spark, schema="id bigint", **options)
    assert stream.bounds() is None
    create_ids_df(spark, [1, 7]).write.save(str(folder), file_format, mode="append")
    assert stream.bounds() == Bounds(1, 7)
    assert collect_sorted_values(stream.read(OffsetRange(1, 7))) == [7]


def test_offset_step_is_derived_from_batch_count(spark, sample_path):
    assert (
        TableStream(spark, path=sample_path, offsetColumn="id").in_batches(3).pace.step
        == 3
    )
    with pytest.raises(DefinitionError, match="no integer"):
        TableStream(spark, path=sample_path, offsetColumn="day").in_batches(3)
