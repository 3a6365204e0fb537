"""Check that each job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from eventquay.catalog import jobs
from eventquay.definitions import get_sql_definition
from tests.support.compare import assert_same_rows, run_sql
from tests.support.hostile import scaled_down

DEFINED_JOBS = [name for name, job in jobs().items() if get_sql_definition(job)]


@pytest.fixture(scope="module", params=["sample_dir", "hostile_files"])
def runs(spark, request):
    """Submit the selected jobs and yield the data directory and their futures by job name.

    Jobs run concurrently because a single small job can't saturate the cores.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    )

    def run_job(name):
        return jobs()[name](spark, data_dir).toArrow()

    with scaled_down() if request.param == "hostile_files" else nullcontext():
        pool = ThreadPoolExecutor(6)
        yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(runs, name):
    data_dir, futures = runs
    expected = run_sql(get_sql_definition(jobs()[name]), data_dir)
    actual = futures[name].result()

    if "ingestion_timestamp" in {*actual.column_names} - {*expected.column_names}:
        actual = actual.drop_columns("ingestion_timestamp")
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
