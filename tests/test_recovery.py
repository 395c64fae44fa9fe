"""Verify that results can be recomputed after executor loss."""

import pytest

from marketlens.catalog import get_jobs
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("large_data_paths")


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["purchase_gaps", "purchase_sessions", "purchase_amount_context"]
)
def test_sliced_and_salted_results_are_unchanged_after_executor_loss(
    spark, awkward_dir, name
):
    result_df = get_jobs()[name](spark, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
