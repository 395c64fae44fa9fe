"""Verify that every job with a reference SQL query returns the same rows as that query."""

import pytest

from marketlens.catalog import load_reference_sql, get_jobs
from tests.support import assert_same_rows, run_sql

SQL_DEFINED_JOBS = {
    name: job for name, job in get_jobs().items() if load_reference_sql(job)
}


def check(spark, job, data_dir):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, load_reference_sql(job)))


@pytest.fixture(scope="module")
def checks(request, spark, large_data_paths, pool):
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    return {
        (case["name"], case["tables"]): pool.submit(
            check,
            spark,
            SQL_DEFINED_JOBS[case["name"]],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
