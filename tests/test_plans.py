"""Test whole-table plans against actual stream batches and plain Python results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import create_ids_df, collect_row_counts, create_df
from tidemark import Bounds, DefinitionError
from tidemark.functions.offsets import to_position
from tidemark.offsets.axes import get_column_axis
from tidemark.offsets.cursor import Cursor, CursorConfig
from tidemark.plans.sizing import compare_ranges, plan_by_row_budget
from tidemark.plans.splits import (
    choose_split_points,
    bisect_ranges,
    plan_parallel_reads,
)
from tidemark.plans.windows import plan_equal_windows, plan_windows

LONG_MAX = 2**63 - 1
MAX_DECIMAL_TEXT = "9" * 17 + "." + "9" * 21


def times_on(day, *clock_times):
    return [f"{day} {time}" for time in clock_times]


@pytest.mark.parametrize(
    ("data_type", "texts", "step", "start"),
    [
        ("tinyint", ["-128", "100", "127", "127"], "100", None),
        ("int", ["5"], "3", None),
        ("int", ["1", "4", "5", "30"], "3", "4"),
        ("int", ["1", "4"], "3", "5"),
        ("bigint", [str(-LONG_MAX - 1), "0", str(LONG_MAX)], str(2**62), None),
        ("bigint", ["1", "2"], "9" * 30, None),
        (
            "decimal(22,21)",
            ["1", "1.25", "1.250000000000000000001", "-0.5"],
            "0.25",
            None,
        ),
        (
            "decimal(38,21)",
            ["0.000000000000000000001", str(10**16), MAX_DECIMAL_TEXT],
            str(10**16),
            None,
        ),
        ("float", ["1.1", "1.2", "1.3", "2.1"], "0.1", None),
        ("float", ["16777216", "16777218", "16777222"], "0.7", None),
        ("double", ["-0.3", "0.0", "0.30000000000000004", "1.2"], "0.1", None),
        ("double", ["1.5"], "0.1", None),
        ("date", ["2023-01-31", "2023-03-28", "2023-03-29", "2024-01-01"], "P1M", None),
        ("date", ["9999-11-30", "9999-12-31"], "P1M1D", None),
        ("date", ["1969-12-25", "1970-01-09"], "P1W", "1969-12-01"),
        (
            "timestamp",
            times_on("2025-11-02", "04:00:00", "06:00:00", "07:00:00.1"),
            "PT1H",
            None,
        ),
        (
            "timestamp_ntz",
            times_on("2025-03-09", "01:30:00", "02:30:00", "04:00:00"),
            "PT1H",
            None,
        ),
    ],
)
def test_window_plan_matches_stream_batches(
    spark, data_type, texts, step, start, monkeypatch
):
    df = create_df(spark, f"offset {data_type}", [(text,) for text in [*texts, None]])
    axis = get_column_axis(df.schema, "offset")
    positions = [axis.parse(text) for text in texts]
    start_position = min(positions) if start is None else axis.parse(start)
    config = CursorConfig(start=start_position, step=axis.parse_span(step))
    cursor = Cursor(axis, config, lambda: Bounds(min(positions), max(positions)))
    expected = Counter()
    while batch := cursor.propose():
        cursor.deliver(batch)
        low = batch.previous_end if batch.number else start_position
        row_count = sum(
            batch.range.overlaps(axis, Bounds(position, position))
            for position in positions
        )
        expected[
            batch.number, axis.rounded(low), axis.rounded(batch.end), row_count
        ] += 1

    plan_df = plan_windows(df, "offset", step, start)
    assert dict(plan_df.dtypes)["lo"] == data_type
    bound_columns = {name: to_position(col(name), axis) for name in ("lo", "hi")}
    assert collect_row_counts(plan_df.withColumns(bound_columns)) == expected

    if data_type.startswith("decimal"):
        monkeypatch.setattr("tidemark.plans.windows.MAX_SEARCHED_DECIMAL_WINDOWS", 0)
        division_plan_df = plan_windows(df, "offset", step, start)
        assert (
            collect_row_counts(division_plan_df.withColumns(bound_columns)) == expected
        )


@pytest.mark.parametrize(
    "plan",
    [
        lambda df: plan_windows(df, "id", "5"),
        lambda df: plan_windows(df.select(col("id").cast("double")), "id", "0.5"),
        lambda df: plan_equal_windows(df, "id", 5),
        lambda df: compare_ranges(df, "id", ["2", "4"]),
        lambda df: plan_by_row_budget(df, "id", 5),
        lambda df: plan_parallel_reads(df, "id", "5", 4),
        lambda df: choose_split_points(df, "id", 4),
        lambda df: bisect_ranges(df, "id", 5),
    ],
)
def test_plan_is_empty_for_null_offsets_and_non_empty_for_single_offset(spark, plan):
    assert plan(create_ids_df(spark, [None])).collect() == []
    assert plan(create_ids_df(spark, [None, 7])).collect() != []


def generate_clustered_ids(base):
    generator = random.Random(3)
    return [
        base + generator.choice([77, n, generator.randrange(10**9)]) for n in range(900)
    ]


@pytest.mark.parametrize("base", [-500, 2**62], ids=["small", "beyond doubles"])
@pytest.mark.parametrize("parts", [1, 4, 2000])
def test_bisect_ranges_matches_recursive_reference(spark, base, parts):
    ids = generate_clustered_ids(base)
    row_budget = -(-len(ids) // parts)

    def bisect_range(low, high, depth, values):
        values = [value for value in values if low < value <= high]
        if len(values) > row_budget and high - low > 1:
            middle = low + (high - low) // 2
            return bisect_range(low, middle, depth + 1, values) + bisect_range(
                middle, high, depth + 1, values
            )
        return [(low, high, depth, len(values))] if values else []

    ranges_df = bisect_ranges(create_ids_df(spark, ids).repartition(16), "id", parts)
    assert collect_row_counts(ranges_df) == Counter(
        bisect_range(min(ids) - 1, max(ids), 0, ids)
    )


@pytest.mark.parametrize(
    ("ids", "typed"),
    [
        ([*range(1000), 10**12], "id"),
        (generate_clustered_ids(-500), "timestamp_micros(id)"),
        (generate_clustered_ids(2**62), "cast(id AS decimal(38,0))"),
    ],
    ids=["sparse", "timestamps", "decimals"],
)
def test_row_budget_plan_matches_greedy_reference(spark, ids, typed):
    row_budget, expected = -(-len(ids) // 10), []
    for value, count in sorted(Counter(ids).items()):
        if expected and expected[-1][2] + count <= row_budget:
            expected[-1] = expected[-1][0], value, expected[-1][2] + count
        else:
            expected.append((value, value, count))
    df = create_ids_df(spark, ids).selectExpr(f"{typed} AS id")
    bound_columns = {
        name: to_position(col(name), get_column_axis(df.schema, "id"))
        for name in ("first", "last")
    }
    actual = sorted(
        plan_by_row_budget(df, "id", 10).withColumns(bound_columns).collect()
    )
    assert actual == [
        (batch_no, *batch, batch[2] > row_budget)
        for batch_no, batch in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("data_type", "stored", "first", "last", "step"),
    [
        ("double", np.float64, 1.0, 100_002.0, 0.1),
        ("float", np.float32, -700.3, 900.7, 0.03),
        ("double", np.float64, 2.0**52 - 301, 2.0**52 + 4000, 1.5),
    ],
    ids=["outlier", "through zero", "rounding ties"],
)
def test_floating_point_windows_reproduce_accumulated_rounding_error(
    spark, data_type, stored, first, last, step
):
    sums = np.add.accumulate(
        [first, *[step] * int(1.5 * (last - first) / step)]
    ).astype(stored)
    edges = np.append(sums[sums < stored(last)], stored(last))
    sampled_edges = np.random.default_rng(0).choice(edges[1:-1], 200)
    values = np.concatenate(
        [edges[[0, -1]], sampled_edges, np.nextafter(sampled_edges, stored(np.inf))]
    )
    counts = np.bincount(np.searchsorted(edges[1:], values), minlength=len(edges) - 1)

    df = create_df(spark, f"offset {data_type}", list(zip(values)))
    plan = plan_windows(df, "offset", str(step)).toArrow().sort_by("window_no")
    for name, expected in {"lo": edges[:-1], "hi": edges[1:], "n": counts}.items():
        assert np.array_equal(plan[name], expected)


def test_read_splits_narrower_than_one_offset_are_empty(spark):
    splits_df = plan_parallel_reads(
        create_ids_df(spark, [1, 2, 2, 3]), "id", "10", 4
    ).drop("window_no")
    assert sorted(collect_row_counts(splits_df)) == [
        (0, 1, 1, 1),
        (1, 1, 2, 2),
        (2, 2, 2, 0),
        (3, 2, 3, 1),
    ]


def test_plans_requiring_exact_steps_reject_doubles_and_months(sample):
    with pytest.raises(DefinitionError, match="divided exactly"):
        bisect_ranges(sample, "twice", 4)
    with pytest.raises(DefinitionError, match="months differ"):
        compare_ranges(sample, "day", ["P1D", "P1M"])
