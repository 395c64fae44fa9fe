"""Tests that bitmap distinct counts are exact and shuffle less data when IDs are dense."""

from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct, xxhash64

from marketlens.operators import distinct
from marketlens.operators.distinct import count_distinct_by_group
from marketlens.sources.tables import read_table
from tests.support import get_physical_plan, run_and_sum_metric, collect_sorted_rows

DISTINCT_COUNT_COLUMNS = {"users": "user_id", "transactions": "txn_id"}


@pytest.mark.parametrize("kind", ["int", "string"])
def test_counts_are_exact_for_edge_case_ids_and_groups(spark, monkeypatch, kind):
    monkeypatch.setattr(distinct, "MIN_IDS_PER_BITMAP", 0)
    rng = Random(0)
    boundary_ids = [None, 0, 1, -1, 32_768, 32_769, -32_768, 2**63 - 1, -(2**63)]
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.randrange(-200, 200),
            rng.choice(boundary_ids),
        )
        for _ in range(900)
    ]
    rows += [("no ids", None, None), ("equal ids", 7, 7)]
    df = spark.createDataFrame(rows, "item string, user_id int, txn_id bigint")
    cast_df = df.withColumn("user_id", col("user_id").cast(kind))
    expected = {
        (
            item,
            *(len({row[n] for row in rows if row[0] == item} - {None}) for n in (1, 2)),
        )
        for item, _, _ in rows
    }
    result_df = count_distinct_by_group(cast_df, ["item"], DISTINCT_COUNT_COLUMNS)
    assert ("bitmap" in get_physical_plan(result_df)) == (kind == "int")
    assert set(collect_sorted_rows(result_df)) == expected


def test_sparse_ids_do_not_use_bitmaps(spark):
    result_df = count_distinct_by_group(
        spark.range(5000).select(xxhash64("id").alias("id")), [], {"n": "id"}
    )
    assert "bitmap" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [(5000,)]


def test_global_count_of_empty_table_is_zero(spark):
    assert collect_sorted_rows(
        count_distinct_by_group(spark.range(0), [], {"ids": "id"})
    ) == [(0,)]


def test_bitmaps_shuffle_fewer_bytes_than_count_distinct(spark, large_dir):
    purchases_df = read_table(spark, large_dir, "purchases")
    bitmap_df = count_distinct_by_group(
        purchases_df, ["item_id"], DISTINCT_COUNT_COLUMNS
    )
    baseline_df = purchases_df.groupBy("item_id").agg(
        *map(count_distinct, DISTINCT_COUNT_COLUMNS.values())
    )
    bitmap_bytes, baseline_bytes = (
        run_and_sum_metric(df, "shuffleBytesWritten") for df in (bitmap_df, baseline_df)
    )
    assert bitmap_bytes < 0.8 * baseline_bytes
    assert collect_sorted_rows(bitmap_df) == collect_sorted_rows(baseline_df)
