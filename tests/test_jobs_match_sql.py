"""Tests that each job with an equivalent SQL query matches that query's output in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadbay.jobs import JOBS, get_equivalent_sql
from tests.support import assert_job_result

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def run_comparison(name: str, source_dir: str) -> None:
        assert_job_result(
            JOBS[name], source_dir, JOBS[name](spark.newSession(), source_dir)
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_equivalent_sql(comparisons, folder, name):
    comparisons[name, folder].result()
