"""Test that rerunning a job after new data arrives matches a single run over the full source."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from loadbay.jobs import JOBS, get_equivalent_sql
from loadbay.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_job_result,
    run_with_manual_cleanup,
    write_tables,
)

# These jobs report only the current run's changes, so their reruns are tested separately.
CHANGE_REPORTING_JOBS = {
    "erase_customer_events",
    "replace_changed_months",
    "refresh_daily_revenue",
}
# These jobs number their runs, so the first run uses the first of their default cutoff dates.
FIRST_RUN_ARGS = {
    "incremental_load_lines": [date(2024, 3, 1)],
    "maintain_event_store": [date(2024, 3, 15)],
    "retry_held_lines": [date(2024, 2, 15)],
}
JOBS_WITH_TARGET_DIR = [
    name
    for name, job in JOBS.items()
    if "target_dir" in inspect.signature(job).parameters
    and get_equivalent_sql(job)
    and name not in CHANGE_REPORTING_JOBS
]
TIME_COLUMNS = ARRIVAL_COLUMNS | {
    "customer_snapshots": "snapshot_date",
    "customer_late_extracts": "arrived_at",
    "erasure_requests": "requested_at",
}


def build_earlier_snapshot() -> dict[str, list]:
    """Return the edge-case tables as of mid-March 2024."""
    tables = generate_edge_case_tables(seed=1)
    for name, column in TIME_COLUMNS.items():
        rows = make_arrow_table(SCHEMAS[name], tables[name]).to_pylist()
        tables[name] = [row for row in rows if str(row[column]) < "2024-03-15"]
    return tables | {name: tables[name][::2] for name in ("orders", "order_export")}


@pytest.fixture(scope="module")
def second_runs(request, spark, awkward_dir, tmp_path_factory):
    """Run the selected jobs concurrently and yield their futures by job name."""
    earlier_dir = write_tables(
        tmp_path_factory.mktemp("earlier"), **build_earlier_snapshot()
    )

    def run_twice(name: str, target_dir: str) -> None:
        job, session = JOBS[name], spark.newSession()
        job(session, earlier_dir, target_dir, *filter(None, [FIRST_RUN_ARGS.get(name)]))
        result = run_with_manual_cleanup(job, session, awkward_dir, target_dir)
        assert_job_result(job, awkward_dir, result)

    names = [
        t.callspec.params["name"]
        for t in request.session.items
        if t.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_twice, name, str(tmp_path_factory.mktemp(name)))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_TARGET_DIR)
def test_second_run_matches_full_load(second_runs, name):
    second_runs[name].result()
