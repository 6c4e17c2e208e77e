"""Test distributed running aggregates and the joins built on them against plain Python results."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when
from pyspark.sql.types import LongType

from tests.support import (
    create_ids_df,
    collect_row_counts,
    create_df,
    collect_sorted_values,
)
from tidemark.operators import joins, offset_logs, range_totals
from tidemark.operators.offset_health import find_widest_gaps
from tidemark.operators.ordered import (
    SLICE,
    Last,
    Max,
    Sum,
    aggregate_preceding,
    with_slices,
)
from tidemark.operators.search import SortedValues
from tidemark.session import temporary_settings


@pytest.fixture
def generator():
    return random.Random(7)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_binary_search_counts_smaller_values(spark, generator, size):
    pivots = sorted(generator.choices(range(10), k=size))
    values = SortedValues.of_numbers(pivots, LongType())
    result_df = values.count_below(spark.range(-1, 11), col("id"), "n")
    assert dict(result_df.collect()) == {
        value: bisect_left(pivots, value) for value in range(-1, 11)
    }


def test_large_binary_search_result_can_be_filtered_and_joined(spark):
    pivots = SortedValues.of_numbers(range(300_000), LongType())
    result_df = pivots.count_below(
        spark.range(299_990, 300_005), col("id"), "n"
    ).filter("n = 299999")
    assert collect_sorted_values(
        result_df.join(create_ids_df(spark, [299_999]).toDF("n"), "n")
    ) == [299_999]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("size", [0, 1, 3000])
def test_running_aggregates_cover_exactly_the_preceding_rows(
    spark, generator, descending, size
):
    rows = [
        (
            generator.choice(["", "hot", "hot", "é\n"]),
            n,
            generator.choice([None] * 99 + [n - 1500]),
        )
        for n in range(size)
    ]
    value = col("value")
    aggregated_df = aggregate_preceding(
        create_df(spark, "key string, id int, value int", rows).repartition(5),
        ["key", "id"],
        {"total": Sum(value), "largest": Max(value), "nearest": Last(value)},
        descending=descending,
    )
    expected, seen = Counter(), []
    for row in sorted(rows, reverse=descending):
        expected[
            (*row, *((sum(seen), max(seen), seen[-1]) if seen else (None,) * 3))
        ] += 1
        seen += [] if row[2] is None else [row[2]]
    assert collect_row_counts(aggregated_df) == expected


def test_skip_ties_excludes_peer_rows_for_rare_and_frequent_values(spark, generator):
    rows = [
        (generator.choice([500, generator.randrange(1000)]), 1) for _ in range(3000)
    ]
    df = create_df(spark, "moment bigint, one int", rows).repartition(5)
    aggregated_df = aggregate_preceding(
        df, ["moment"], {"before": Sum(col("one"))}, skip_ties=True
    )
    times = sorted(time for time, _ in rows)
    assert collect_row_counts(aggregated_df) == Counter(
        (t, 1, bisect_left(times, t) or None) for t in times
    )


def test_skewed_key_is_spread_across_partitions(spark):
    num_rows = 90_000
    key = when(col("id") % 3 == 0, 45_000).otherwise(col("id")).alias("key")
    skewed_df = spark.range(num_rows, numPartitions=16).select(key)
    slice_counts_df = (
        with_slices(skewed_df, ["key"]).filter("key <> 45000").groupBy(SLICE).count()
    )
    assert max(collect_sorted_values(slice_counts_df, "count")) < num_rows / 4

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with temporary_settings(spark, settings):
        aggregated_df = aggregate_preceding(
            skewed_df, ["key"], {"total": Sum(col("key"))}
        )
        partition_counts_df = aggregated_df.groupBy(spark_partition_id()).agg(
            F.count("total").alias("n")
        )
        assert max(collect_sorted_values(partition_counts_df, "n")) < num_rows / 4


def test_as_of_join_matches_latest_version_at_or_before_each_row(spark, generator):
    def generate_rows(count):
        keys = [None, 1, 1, 1, 2, 3]
        times = [None, *range(30)]
        return [
            (n, generator.choice(keys), generator.choice(times)) for n in range(count)
        ]

    rows = generate_rows(600) + [(600, 9, 5)]
    versions = generate_rows(120)
    joined_df = joins.join_as_of(
        create_df(spark, "id int, key int, time int", rows),
        create_df(spark, "id int, key int, changed int", versions),
        "key",
        "time",
        ["changed", "id"],
        "version",
    )

    def get_version_id_as_of(key, time):
        if None in (key, time):
            return None
        candidates = [
            (ts, n)
            for n, k, ts in versions
            if k == key and ts is not None and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = Counter((n, get_version_id_as_of(key, time)) for n, key, time in rows)
    assert collect_row_counts(joined_df.select("id", "version.id")) == expected


def test_find_hot_keys_returns_bounded_non_null_candidates(spark):
    ids_df = create_ids_df(
        spark, [*range(1000), *[7] * 500, *[None] * 500, *[9] * 40]
    ).repartition(3)
    hot_keys = joins.find_hot_keys(ids_df, "id")
    assert {7, 9} <= set(hot_keys) and None not in hot_keys and len(hot_keys) <= 50


def test_bitmap_prefilter_has_no_false_negatives_at_any_size(spark, monkeypatch):
    df = spark.range(10)
    batch_df = create_ids_df(spark, [1, 1, 2, None])
    assert collect_sorted_values(joins.prefilter_by_keys(df, batch_df, "id")) == [1, 2]
    smallint_df = batch_df.select(col("id").cast("smallint"))
    assert collect_sorted_values(joins.prefilter_by_keys(df, smallint_df, "id")) == [
        1,
        2,
    ]
    monkeypatch.setattr(joins, "KEY_BITMAP_WORDS", 2)
    candidate_ids = collect_sorted_values(
        joins.prefilter_by_keys(spark.range(1000), spark.range(50), "id")
    )
    assert candidate_ids[:50] == list(range(50)) and 50 < len(candidate_ids) < 500


@pytest.mark.parametrize(
    ("shared_ends", "block"),
    [(3, 2), (1000, 255), (1000, 8)],
    ids=["sorted", "block", "blocks"],
)
def test_range_totals_match_brute_force_scan(
    spark, generator, monkeypatch, shared_ends, block
):
    monkeypatch.setattr(range_totals, "MAX_SHARED_ENDS", shared_ends)
    monkeypatch.setattr(range_totals, "ENDS_PER_BLOCK", block)
    values = [
        (generator.choice([40, generator.randrange(100)]), n - 200) for n in range(500)
    ]
    ranges = [
        (n, generator.randrange(-5, 105), generator.choice([40, n])) for n in range(110)
    ]
    totals_df = range_totals.sum_over_ranges(
        create_df(spark, "value bigint, amount int", values),
        create_df(spark, "id int, low bigint, high bigint", ranges),
        ["amount"],
    )
    assert collect_row_counts(totals_df) == Counter(
        (n, low, high, sum(amount for value, amount in values if low < value <= high))
        for n, low, high in ranges
    )


def test_gap_before_duplicate_values_is_reported_once(spark):
    ids_df = create_ids_df(spark, [*range(300), *[1000] * 300, 1005, None]).repartition(
        5
    )
    gaps_df = find_widest_gaps(ids_df, "id", count=3)
    assert sorted(gaps_df.collect()) == [
        (1, 299, 1000, 701),
        (2, 1000, 1005, 5),
        (3, 0, 1, 1),
    ]


def test_log_entries_are_compared_with_previous_across_blocks_and_gaps(
    spark, monkeypatch
):
    monkeypatch.setattr(offset_logs, "BLOCK_BITS", 2)
    batch_numbers = [0, 1, 3, 3, 4, 7, 21, 40, 41]
    entries = [
        (stream_id, n, "int", n % 10)
        for stream_id in (1, 2)
        for n in batch_numbers[stream_id - 1 :]
    ]
    schema = "stream_id int, batch_no bigint, offset_type string, end_offset string"
    comparison_df = offset_logs.compare_with_previous(create_df(spark, schema, entries))
    assert collect_row_counts(comparison_df.drop("outcome")) == Counter(
        (
            stream_id,
            current,
            current - previous - 1,
            1 if current % 10 > previous % 10 else -1,
        )
        for stream_id in (1, 2)
        for previous, current in pairwise(sorted(set(batch_numbers[stream_id - 1 :])))
    )
