"""Tests for jobs whose results may vary within a specified tolerance."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow.parquet as pq

from tests.support import connect_duckdb
from tidemark.jobs.audits.sources import commit_delay_percentiles
from tidemark.jobs.derived.activity import stream_daily_distinct_accounts
from tidemark.jobs.planning.offsets import offsets_to_text
from tidemark.jobs.planning.sizing import balanced_split_points

RANK_TOLERANCE = 0.002


def query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_near_quantile(value, quantile, sorted_values):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + RANK_TOLERANCE) * len(sorted_values) + 1
    assert upper_rank >= (quantile - RANK_TOLERANCE) * len(sorted_values) - 1


def test_split_points_approximate_evenly_spaced_quantiles(spark, data_dir):
    sorted_rows = query(data_dir, "SELECT row_time FROM source_rows ORDER BY 1")
    timestamps = [row[0] for row in sorted_rows if row[0]]
    points = (
        balanced_split_points(spark, data_dir).orderBy("split_no").toArrow().to_pydict()
    )
    assert points["split_no"] == list(range(1, 64))
    assert points["split_time"] == sorted(points["split_time"])
    for split_no, split_time in enumerate(points["split_time"], 1):
        assert_near_quantile(split_time, split_no / 64, timestamps)


def test_commit_delay_percentiles_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT visible_at::DATE, list_sort(list(epoch_us(visible_at) - epoch_us(row_time)))
        FROM source_rows WHERE row_time IS NOT NULL GROUP BY 1
    """
    delays = dict(query(data_dir, sql))
    rows = commit_delay_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (d, len(v), v[-1]) for d, v in delays.items()
    )
    for row in rows:
        assert row.p50_delay <= row.p95_delay <= row.p99_delay <= row.max_delay
        for value, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(value, quantile, delays[row.commit_date])


def test_daily_distinct_accounts_are_estimated_within_five_percent(spark, data_dir):
    sql = """
        SELECT row_date, count(*), count(DISTINCT account_id)
        FROM source_rows WHERE row_date IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    rows = sorted(stream_daily_distinct_accounts(spark, data_dir).collect())
    for row, (row_date, row_count, account_count) in zip(
        rows, query(data_dir, sql), strict=True
    ):
        assert (row.row_date, row.n) == (row_date, row_count)
        assert abs(row.n_accounts - account_count) <= max(2, 0.05 * account_count)


def test_offset_strings_round_trip_exactly(spark, data_dir):
    source_rows = (
        pq.read_table(f"{data_dir}/source_rows.parquet").sort_by("row_id").to_pylist()
    )
    result_rows = (
        offsets_to_text(spark, data_dir).orderBy("row_id").toArrow().to_pylist()
    )
    for row, actual in zip(source_rows, result_rows, strict=True):
        time = row["row_time"]
        date = row["row_date"]
        decimal = row["score_decimal"]
        fraction = time and (f"{time:%f}".rstrip("0") or "0")
        assert actual["id_text"] == str(row["row_id"])
        assert actual["date_text"] == (date and date.isoformat())
        assert actual["time_text"] == (time and f"{time:%Y-%m-%d %H:%M:%S}.{fraction}")
        assert actual["decimal_text"] == (
            None if decimal is None else f"{decimal:.21f}"
        )
        assert (actual["time_back"], actual["decimal_back"]) == (time, decimal)
        for dtype, parse in (("float", np.float32), ("double", np.float64)):
            value = row[f"score_{dtype}"]
            text = actual[f"{dtype}_text"]
            parsed = actual[f"{dtype}_back"]
            if value is not None and math.isfinite(value):
                assert parse(text) == value == parsed
            else:
                assert text is None and parsed is None
