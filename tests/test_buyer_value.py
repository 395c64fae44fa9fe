"""Tests that the buyer spend forecast is accurate and has no leakage from the holdout period."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from marketlens.models.buyer_value import forecast_spend
from marketlens.models.queries import buyer_spend_forecast
from marketlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_source_df,
    purchase,
    run_sql,
    collect_sorted_rows,
)

HALF_YEARS_SQL = """
WITH paid AS (
  SELECT user_id, amount, max(purchased_at::DATE) OVER () - purchased_at::DATE AS days_ago
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL
)
SELECT user_id,
  count(*) FILTER (days_ago < 180) AS actual_purchases,
  coalesce(sum(amount) FILTER (days_ago < 180), 0)::DECIMAL(28, 2) AS actual_spend,
  count(*) FILTER (days_ago // 180 = 1) AS earlier_purchases,
  coalesce(sum(amount) FILTER (days_ago // 180 = 1), 0) AS earlier_spend
FROM paid GROUP BY user_id HAVING max(days_ago) >= 180
"""


@pytest.mark.parametrize(
    "data_dir", ["small_dir", "medium_dir", "large_dir"], indirect=True
)
def test_forecast_beats_previous_half_year_baseline(spark, data_dir):
    forecast_df = buyer_spend_forecast(spark, data_dir)
    reference = run_sql(data_dir, HALF_YEARS_SQL)
    assert_same_rows(
        forecast_df.select(*forecast_df.columns[:3]), reference.select(range(3))
    )
    merged_pdf = forecast_df.toPandas().merge(reference.to_pandas()).astype(float)
    for measure in ("purchases", "spend"):
        actual = merged_pdf[f"actual_{measure}"]
        predicted = merged_pdf[f"expected_{measure}"]
        baseline = merged_pdf[f"earlier_{measure}"]
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)
        assert (predicted - actual).abs().sum() <= 0.82 * (
            baseline - actual
        ).abs().sum()


def test_holdout_purchases_do_not_leak_into_forecast(spark, small_dir):
    purchases_df = read_table(spark, small_dir, "purchases")
    last_purchase_df = make_source_df(
        spark, "purchases", [purchase(-1, user_id=-1, at="2025-01-01")]
    )
    train_df = purchases_df.where(col("purchased_at").cast("date") <= "2024-07-05")
    full_forecast_df, train_forecast_df = (
        forecast_spend(df.union(last_purchase_df)).drop(
            "actual_purchases", "actual_spend"
        )
        for df in (purchases_df, train_df)
    )
    assert_same_rows(full_forecast_df, train_forecast_df.toArrow())


def test_single_purchase_history_yields_finite_forecast(spark, empty_dir):
    cutoff = datetime(2024, 1, 1, 23, 59)
    events = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (3, 2, 180)]
    rows = [
        purchase(txn, user, at=cutoff + timedelta(day_offset))
        for txn, user, day_offset in events
    ]
    [(*actual, predicted_purchases, predicted_spend)] = collect_sorted_rows(
        forecast_spend(make_source_df(spark, "purchases", rows))
    )
    assert actual == [1, 1, 10]
    assert 0 < predicted_purchases < predicted_spend < math.inf
    assert buyer_spend_forecast(spark, empty_dir).collect() == []
