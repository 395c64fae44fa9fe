"""Verify that a merge shuffles only candidate matches instead of the full table."""

import pytest
from pyspark.sql.functions import col, lit

from marketlens.operators.joins import screen
from marketlens.sources.stored import KeyedTable
from tests.support import run_and_sum_metric, settings, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_data_paths")


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_prefilter_preserves_rows_and_has_no_false_negatives(spark, kind):
    df = spark.range(-2000, 2000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key % 10 = 0 OR key IS NULL").select(col("key").cast(kind))
    candidates_df, unmatched_df = screen(df, keys_df, ["key"])
    assert set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)


def test_merge_without_broadcast_avoids_full_table_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    changed_keys_df = spark.range(0, 20_000, 100)
    table.replace(spark.range(20_000).withColumn("version", lit(0)))
    table.upsert(changed_keys_df.withColumn("version", lit(1)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_and_sum_metric(table.read(), "shuffleRecordsWritten") < 3000
        assert (
            run_and_sum_metric(
                table.read_keys(changed_keys_df), "shuffleRecordsWritten"
            )
            < 3000
        )
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 19_800),
        (1, 200),
    ]
    assert collect_sorted_rows(table.read_keys(changed_keys_df)) == [
        (n, 1) for n in range(0, 20_000, 100)
    ]
