"""Compare each job's output with its reference SQL query, where one exists."""

import pytest

from tests.support.ahead import precompute_cases
from tests.support.compare import assert_rows_equal, query
from viewmart.catalog import get_all_jobs, load_reference_sql

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [
    name for name, job in JOBS.items() if load_reference_sql(job)
]


@pytest.fixture(scope="module")
def folders(shop_dir, awkward_dir, empty_dir):
    return {"shop": shop_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(session, name, dataset="empty"):
        return JOBS[name](session, folders[dataset]).toArrow()

    yield from precompute_cases(request, spark, run_job)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("dataset", ["shop", "awkward"])
def test_job_matches_reference_sql(results, folders, dataset, name):
    expected = query(folders[dataset], load_reference_sql(JOBS[name]))
    result = results[frozenset([name, dataset])].result()
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)
