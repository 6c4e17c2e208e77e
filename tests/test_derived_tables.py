"""Edge cases for tables derived from a stream, with batches replayed to check idempotency."""

import uuid
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.types import IntegerType, StructType

from tests.support import create_df, collect_sorted_values
from tidemark import BadPayloadError, DefinitionError, TableStream, catch_up, run_once
from tidemark.offsets.cursor import Cursor
from tidemark.offsets.ranges import Batch, OffsetRange
from tidemark.streaming import accumulating
from tidemark.streaming.accumulating import RunningBalances, Sessions
from tidemark.streaming.checkpoints import Checkpoint
from tidemark.streaming.merging import CurrentStateTable, HistoryTable
from tidemark.streaming.routing import AsOfEnricher, LateRowRouter, RecordLoader

VERSION_SCHEMA = "id int, key int, changed int, deleted boolean"
VERSIONS = [
    (1, 7, 10, False),
    (2, 7, 30, True),
    (3, 8, 10, True),
    (4, 7, 20, False),
    (5, 8, 10, False),
    (6, 8, None, False),
    (9, 7, 5, False),
]


def create_stream(spark, schema, rows, step, **options):
    df = create_df(spark, schema, rows)
    offset_options = {"offsetColumn": df.columns[0], "maxTriggerOffsetRange": step}
    return TableStream.over(df, **offset_options, **options)


def create_file_stream(spark, folder, schema, rows, step):
    df = create_df(spark, schema, rows)
    df.write.mode("append").parquet(str(folder))
    offset_options = {"offsetColumn": df.columns[0], "maxTriggerOffsetRange": step}
    return TableStream(spark, path=folder, **offset_options)


def deliver_each_batch_twice(stream, sink):
    cursor = Cursor(stream.axis, stream.pace, stream.bounds)
    while batch := cursor.propose():
        cursor.deliver(batch)
        for _ in range(2):
            sink(stream.read(batch.range), batch)
    return sink


def test_backdated_version_does_not_undo_delete(spark, tmp_path):
    stream = create_stream(spark, VERSION_SCHEMA, VERSIONS, 2)
    state = CurrentStateTable(
        stream, str(tmp_path), "key", ["changed", "id"], "deleted"
    )
    assert deliver_each_batch_twice(stream, state).read().collect() == [(5, 8, 10)]


def test_backdated_version_splits_validity_period(spark, tmp_path):
    stream = create_stream(spark, VERSION_SCHEMA, VERSIONS, 2)
    history = HistoryTable(stream, str(tmp_path), "key", "changed", "id", "deleted")
    periods_df = deliver_each_batch_twice(stream, history).read()
    expected = [(1, 7, 10, 20), (4, 7, 20, 30), (5, 8, 10, None), (9, 7, 5, 10)]
    assert sorted(periods_df.collect()) == expected


def test_minimum_balance_is_tracked_within_and_across_batches(spark, tmp_path):
    rows = [
        (1, 7, 5),
        (2, 8, None),
        (3, None, 9),
        (8, 7, -9),
        (9, 7, 6),
        (10, 9, 2),
        (11, 9, 1),
    ]
    stream = create_stream(spark, "id int, key int, amount decimal(6,2)", rows, 3)
    sink = RunningBalances(stream, str(tmp_path), "key", "amount")
    balances_df = deliver_each_batch_twice(stream, sink).read()
    assert sorted(balances_df.collect()) == [
        (7, 3, 2, -4, 9),
        (8, 1, 0, 0, 2),
        (9, 2, 3, 2, 11),
    ]


def test_hot_key_balance_is_correct_with_multilevel_aggregation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(accumulating, "MAX_CHAIN_LENGTH", 8)
    rows = [(n, 7, n * n % 41 - 20) for n in range(-128, 128)]
    stream = create_stream(spark, "id tinyint, key int, amount int", rows, 150)
    balances = RunningBalances(stream, str(tmp_path), "key", "amount")
    running_totals = list(accumulate(amount for _, _, amount in rows))
    result = deliver_each_batch_twice(stream, balances).read().collect()
    assert result == [(7, 256, running_totals[-1], min(running_totals), 127)]


def test_session_spans_empty_batches_and_inactivity_equal_to_gap(spark, tmp_path):
    rows = [
        (-3, 7, "1.5"),
        (-3, 7, None),
        (7, 7, "1"),
        (18, 7, None),
        (0, 8, "2"),
        (5, None, "9"),
    ]
    stream = create_stream(spark, "moment int, key int, amount decimal(6,2)", rows, 4)
    sessions = Sessions(stream, str(tmp_path), "key", "amount", gap="10")
    assert sorted(deliver_each_batch_twice(stream, sessions).read().collect()) == [
        (7, -3, 7, 3, Decimal("2.5"), False),
        (7, 18, 18, 1, None, True),
        (8, 0, 0, 1, 2, False),
    ]


def test_lateness_depends_on_earlier_batches_only(spark, tmp_path):
    rows = [(1, None), (4, 100), (5, 0), (8, 90), (9, 89)]
    stream = create_stream(spark, "id int, moment int", rows, 2)
    router = deliver_each_batch_twice(
        stream, LateRowRouter(stream, str(tmp_path), "moment", "10")
    )
    assert collect_sorted_values(router.main.read()) == [4, 5, 8]
    side_output_df = router.side.read().select("id", "route")
    assert sorted(side_output_df.collect()) == [(1, "no_time"), (9, "late")]


@pytest.mark.parametrize("time", ["moment", "id"])
def test_as_of_join_selects_version_effective_at_event_time(spark, tmp_path, time):
    rows = [(event_time, event_time, 7) for event_time in (4, 10, 29, 30)]
    stream = create_stream(spark, "moment int, id int, key int", rows, 25)
    versions_df = create_df(spark, VERSION_SCHEMA, VERSIONS).withColumnRenamed(
        "id", "version"
    )
    options = {
        "version_order": ["changed", "version"],
        "deleted": "deleted",
        "columns": ["version"],
    }
    enricher = AsOfEnricher(stream, str(tmp_path), versions_df, "key", time, **options)
    enriched_df = (
        deliver_each_batch_twice(stream, enricher)
        .enriched.read()
        .select("id", "version")
    )
    assert sorted(enriched_df.collect()) == [(4, None), (10, 1), (29, 4), (30, None)]


def count_shuffled_rows(spark, action):
    """Run `action` and return the total shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "open_sink",
    [
        lambda stream, path, _: RunningBalances(stream, path, "key", "changed"),
        lambda stream, path, _: HistoryTable(
            stream, path, "key", "changed", "id", "deleted"
        ),
        lambda stream, path, df: AsOfEnricher(
            stream,
            path,
            df.withColumn("v", df.id),
            "key",
            "id",
            ["changed"],
            "deleted",
            ["v"],
        ),
    ],
    ids=["balances", "history", "as of"],
)
def test_batch_shuffle_size_does_not_grow_with_history(spark, tmp_path, open_sink):
    def measure_batch_shuffle(history_size):
        # Half of the historical rows share their keys with the new batch.
        columns = (
            "if(id % 2 = 0, pmod(id, 20), id) AS key",
            "id AS changed",
            "false AS deleted",
        )
        df = spark.range(-history_size, 101, numPartitions=1).selectExpr("id", *columns)
        stream = TableStream.over(df, offsetColumn="id")
        sink = open_sink(stream, str(tmp_path / str(history_size)), df)
        history_batch = Batch(0, OffsetRange(None, 0))
        new_batch = Batch(1, OffsetRange(0, 100), 0)
        sink(stream.read(history_batch.range), history_batch)
        return count_shuffled_rows(
            spark, lambda: sink(stream.read(new_batch.range), new_batch)
        )

    assert 100 < measure_batch_shuffle(20_000) <= 1.05 * measure_batch_shuffle(2_000)


def test_accumulating_sink_rejects_lookback(spark, tmp_path):
    stream = create_stream(spark, "id int, key int, amount int", [], 3, lookback=1)
    with pytest.raises(DefinitionError, match="lookback"):
        RunningBalances(stream, str(tmp_path), "key", "amount")


def test_strict_load_reports_invalid_message_and_does_not_commit_batch(spark, tmp_path):
    rows = [
        (1, '{"qty": 1}'),
        (4, '{"qty": 2}'),
        (5, '{"qty": "3"}'),
        (9, '{"qty": 4}'),
    ]
    stream = create_stream(spark, "id int, payload string", rows, 2)
    schema = StructType().add("qty", IntegerType(), nullable=False)
    loader = RecordLoader(stream, str(tmp_path), "id", "payload", schema, strict=True)
    with pytest.raises(BadPayloadError, match=r"id 5 \(bad_fields\)"):
        stream.catch_up(loader, str(tmp_path / "checkpoint"))
    checkpoint = Checkpoint(spark, str(tmp_path / "checkpoint"))
    assert (
        checkpoint.last_committed()["batch"],
        checkpoint.last_logged()["batch"],
    ) == (0, 1)
    assert collect_sorted_values(loader.loaded.read()) == [1]
