"""Regression tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from tidemark.jobs.audits import copies, fleet, sources
from tidemark.jobs.catalog import discover_jobs
from tidemark.jobs.payloads import reading, writing
from tidemark.jobs.planning import offsets, sizing, windows

JOBS = discover_jobs(copies, fleet, sources, reading, writing, offsets, sizing, windows)
BATCH_JOBS = {name: job for name, job in JOBS.items() if not name.startswith("stream_")}


@pytest.fixture
def plan_of(spark, billing_dir, capsys):
    def explain(job):
        job(spark, billing_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_avoid_cross_joins_and_unexpected_python_udfs(plan_of, name):
    plan = plan_of(BATCH_JOBS[name])
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|InPandas|InArrow", plan)
    # The Python fallback only gets payloads that Spark's parser rejected and that may exceed its limits.
    udf_calls = re.findall(
        r"\) ArrowEvalPython\n.*\nArguments: \[(\w+\(CASE WHEN)", plan
    )
    assert udf_calls == ["_parse_all(CASE WHEN"] * (name in discover_jobs(reading))
    assert plan.count("ArrowEvalPython") == 2 * len(udf_calls)


def test_range_read_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(offsets.read_offset_range)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(row_time,.*LessThanOrEqual\(row_time,", plan
    )
    assert "note" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [windows.window_plan_timestamps, windows.window_plan_months]
)
def test_window_plan_uses_single_shuffle_of_partial_counts(plan_of, job):
    plan = plan_of(job)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_sum" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reading.json_field_violations,
        reading.json_tree_extract,
        reading.json_path_census,
    ],
)
def test_payload_is_parsed_once(plan_of, job):
    assert plan_of(job).count("parseJson") == 1
