"""Precompute the cases of a parametrised test concurrently.

Small Spark jobs are dominated by single-threaded query planning, so several can run at once.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

_MAX_WORKERS = 4


def precompute_cases(
    request: pytest.FixtureRequest, spark: SparkSession, run_case: Callable[..., object]
) -> Iterator[dict[frozenset, Future]]:
    """Submit `run_case(session, **params)` for each selected test that uses the calling fixture.

    Each case gets its own Spark session. Yields futures keyed by the frozenset of parameter values.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {
        frozenset(case.values()): pool.submit(run_case, spark.newSession(), **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
