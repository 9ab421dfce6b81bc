"""Tests that every job with a plain SQL equivalent returns exactly the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from outfall.catalog import jobs
from outfall.plain_sql import build_plain_sql
from tests.support import to_multiset, run_plain_sql

JOBS_WITH_SQL = [name for name, job in jobs().items() if build_plain_sql(job)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently and yield their futures; query planning dominates on inputs this small."""
    # A job that publishes under a fixed name must not run concurrently with itself.
    job_locks = {
        name: Lock() if name == "catalog_report" else nullcontext()
        for name in JOBS_WITH_SQL
    }

    def run_job(job_name, folder):
        with job_locks[job_name]:
            result_df = jobs()[job_name](spark, folder)
            return result_df.dtypes, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_plain_sql(request, results, name, tables):
    dtypes, rows = results[name, tables].result()
    expected_dtypes, expected_rows = run_plain_sql(
        request.getfixturevalue(tables), jobs()[name]
    )
    assert dtypes == expected_dtypes
    assert rows == expected_rows
    assert rows or tables == "empty"
