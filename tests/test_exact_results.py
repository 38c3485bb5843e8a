"""Test that every deterministic, non-approximate job exactly matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salestrata.queries import streams
from tests.comparing import assert_matches_sql
from tests.exact_jobs import EXACT_JOBS


def compare(spark, job, folder):
    assert_matches_sql(job(spark.newSession(), folder), folder, EXACT_JOBS[job])


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently as each uses only one core."""
    batch_pool = ThreadPoolExecutor(4)
    streaming_pool = ThreadPoolExecutor(1)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            job = test.callspec.params["job"]
            kind = test.callspec.params["kind"]
            pool = streaming_pool if job.__module__ == streams.__name__ else batch_pool
            folder = request.getfixturevalue(f"{kind}_extract")
            futures[job, kind] = pool.submit(compare, spark, job, folder)
    yield futures
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("kind", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, kind, job):
    comparisons[job, kind].result()
