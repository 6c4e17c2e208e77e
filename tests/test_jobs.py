"""Compare each job with its reference SQL on the billing tables and an edge-case variant."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import CONCURRENT_CASES, assert_equals_sql
from tidemark.jobs.catalog import JOBS, expected_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]


@pytest.fixture(scope="module")
def results(request, spark, table_dirs):
    """Submit the selected tests' jobs to a thread pool up front and yield their futures."""
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]

    def run_job(name, tables):
        return JOBS[name](spark, table_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["billing", "odd"])
def test_job_matches_reference_sql(results, table_dirs, name, tables):
    assert_equals_sql(
        results[name, tables].result(), expected_sql(JOBS[name]), table_dirs[tables]
    )
