"""With the shipped limits, on tables large enough to be sliced, jobs still equal their SQL."""

import pytest

from marketlens.catalog import load_reference_sql, get_jobs
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["listing_duration_profile", "purchase_amount_summary", "purchase_gaps"]
)
def test_job_matches_reference_sql_on_large_tables(spark, large_dir, name):
    job = get_jobs()[name]
    assert_same_rows(job(spark, large_dir), run_sql(large_dir, load_reference_sql(job)))
