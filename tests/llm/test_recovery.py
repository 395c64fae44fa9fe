"""Test that results are unchanged and recomputable when executors are lost after every step."""

import pytest

from marketlens.catalog import discover_jobs
from marketlens.llm import queries
from marketlens.sources import scratch
from tests.support import collect_sorted_rows
from tests.test_recovery import simulate_executor_loss

JOBS = discover_jobs(queries)


@pytest.fixture(scope="module")
def undisturbed(spark, small_dir, pool):
    return dict(
        zip(
            JOBS,
            pool.map(
                lambda job: collect_sorted_rows(job(spark, small_dir)), JOBS.values()
            ),
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_are_identical_after_executor_loss(
    spark, small_dir, undisturbed, monkeypatch, name
):
    # _remove_at_exit is called each time a step has materialized its table.
    monkeypatch.setattr(
        scratch, "_remove_at_exit", lambda *_: simulate_executor_loss(spark)
    )
    result_df = JOBS[name](spark, small_dir)
    for _ in range(2):
        assert collect_sorted_rows(result_df) == undisturbed[name]
        simulate_executor_loss(spark)
