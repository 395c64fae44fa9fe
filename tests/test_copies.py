"""Tests that duplicate purchases are counted exactly without shuffling one row per purchase."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from marketlens.catalog import load_reference_sql
from marketlens.operators import partitions
from marketlens.purchases.log import PurchaseLog
from marketlens.purchases.queries import payer_activity
from tests.support import (
    assert_same_rows,
    run_and_sum_metric,
    run_sql,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 500)


def make_buyers_df(ids_df):
    amount = lit(1).cast("decimal(18,2)")
    purchased_at = lit(None).cast("timestamp_ntz")
    return PurchaseLog(
        ids_df.withColumns({"amount": amount, "purchased_at": purchased_at})
    ).buyers()


@pytest.mark.parametrize(
    ("kind", "size"), [("string", 300), ("string", 4000), ("bigint", 4000)]
)
def test_transaction_counts_are_exact_with_null_shared_and_duplicate_ids(
    spark, kind, size
):
    rng = Random(0)
    id_type = str if kind == "string" else int
    user_ids, txn_ids = ([None, *map(id_type, range(count))] for count in (40, 150))
    rows = [(rng.choice(user_ids), rng.choice(txn_ids)) for _ in range(size)]
    rows += [(id_type(1), id_type(11))] * size + [
        (id_type(11), id_type(1)),
        (id_type(99), None),
    ]
    purchase_counts = Counter(user for user, _ in rows)
    distinct_counts = Counter(user for user, txn in set(rows) if txn is not None)
    buyers_df = make_buyers_df(
        spark.createDataFrame(rows, f"user_id {kind}, txn_id {kind}")
    )
    assert Counter(collect_sorted_rows(buyers_df)) == Counter(
        (u, n, distinct_counts[u], n) for u, n in purchase_counts.items()
    )


def test_purchases_are_batched_before_the_shuffle(spark):
    ids_df = spark.range(8000, numPartitions=2).selectExpr(
        "id % 5 user_id", "id % 7900 txn_id"
    )
    buyers_df = make_buyers_df(ids_df)
    assert run_and_sum_metric(buyers_df, "shuffleRecordsWritten") < 800
    assert collect_sorted_rows(buyers_df) == [
        (user, 1600, 1580, 1600) for user in range(5)
    ]


def test_heavily_duplicated_rows_are_combined_before_the_shuffle(spark):
    buyers_df = make_buyers_df(
        spark.range(20_000, numPartitions=2).selectExpr("1 user_id", "7 txn_id")
    )
    assert run_and_sum_metric(buyers_df, "dataSize") < 20_000
    assert collect_sorted_rows(buyers_df) == [(1, 20_000, 1, 20_000)]


def test_payer_activity_with_many_buckets_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, load_reference_sql(payer_activity))
    assert_same_rows(payer_activity(spark, small_dir), expected)
