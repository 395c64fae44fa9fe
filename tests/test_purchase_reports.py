"""Tests for null handling, rounding, sorting and filtering in the game purchase reports.

Expected values are computed by hand.
"""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marketlens.purchases import activity, amounts, frequency, items, payers, queries
from tests.support import make_source_df, purchase, collect_sorted_rows


def log(spark, *overrides):
    """Build a purchases DataFrame with one row per dict of overrides to the default purchase."""
    return make_source_df(
        spark,
        "purchases",
        [purchase(txn_id, **fields) for txn_id, fields in enumerate(overrides)],
    )


def make_regular_purchases(user_id, interval_days, purchases=25):
    start = datetime(2024, 1, 1)
    return [
        {"user_id": user_id, "at": start + timedelta(n * interval_days)}
        for n in range(purchases)
    ]


def test_segments_without_payers_or_name_have_null_payers(spark):
    segments = make_source_df(
        spark, "segments", [(1, "empty"), (2, "frugal"), (3, None), (4, "mixed")]
    )
    players = make_source_df(
        spark,
        "players",
        [(1, 2, 0), (2, 2, 0), (3, 3, 1), (4, 4, 1), (5, 4, None), (6, 9, 1)],
    )
    assert collect_sorted_rows(payers.payer_share_by_segment(players, segments)) == [
        (None, 1, None, None),
        ("empty", 0, None, None),
        ("frugal", 2, None, None),
        ("mixed", 2, 1, 0.5),
    ]


def test_zero_and_missing_amounts(spark):
    purchases = log(
        spark, {"amount": "0"}, {"amount": "0"}, {"amount": "5"}, {"amount": None}
    )
    assert collect_sorted_rows(amounts.anomaly_counts(purchases)) == [
        ("missing", 1),
        ("zero", 2),
    ]
    assert collect_sorted_rows(amounts.zero_share(purchases)) == [(0.5,)]


def test_median_and_stddev_round_half_up(spark):
    summary = amounts.amount_summary(log(spark, {"amount": "1.00"}, {"amount": "1.01"}))
    assert summary.first().amount_median == Decimal("1.01")
    purchases = log(spark, *[{"amount": "517.10"}] * 3, {"amount": "517.11"})
    assert items.compute_amount_variation(purchases).first().amount_sd == 0.01


def test_max_amounts_do_not_overflow(spark):
    max_amount = "9999999999999999.99"
    purchases = log(spark, *[{"amount": max_amount}] * 200)
    summary = amounts.amount_summary(purchases).first()
    assert (summary.amount_sum, summary.amount_median) == (
        200 * Decimal(max_amount),
        Decimal(max_amount),
    )
    assert items.compute_amount_variation(purchases).first().cv_pct == 0


def test_purchases_per_buyer_is_truncated_by_payer_group_but_rounded_by_segment(spark):
    players = make_source_df(
        spark, "players", [(1, 1, 1), (2, 1, 1), (3, 2, 0), (4, 2, None)]
    )
    segments = make_source_df(
        spark, "segments", [(1, "paying"), (2, "no paying buyer")]
    )
    purchases = log(
        spark,
        *[{"user_id": user, "amount": "3"} for user in (1, 1, 1, 1, 2, 2, 2, 3, 4)]
    )
    assert collect_sorted_rows(payers.payer_activity(players, purchases)) == [
        ("non_paying", 1, 1, 3),
        ("non_paying", 1, 1, 3),
        ("paying", 2, 3, 10),
    ]
    by_segment = payers.segment_activity(players, purchases, segments)
    assert collect_sorted_rows(by_segment) == [("paying", 2, 2, 1.0, 1.0, 4, 3, 10)]


def test_popularity_excludes_items_with_only_zero_amount_purchases(spark):
    shop_items = make_source_df(
        spark, "shop_items", [(1, "never sold"), (2, "free"), (3, "unpriced")]
    )
    purchases = log(
        spark, {"item_id": 2, "amount": "0"}, {"item_id": 3, "amount": None}
    )
    players = make_source_df(spark, "players", [(1, 1, 0), (2, 1, 0)])
    assert collect_sorted_rows(items.popularity(shop_items, purchases, players)) == [
        ("never sold", 0, 0.0, 0, 0.0),
        ("unpriced", 1, 1.0, 1, 0.5),
    ]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_tiers_require_min_paid_purchases_and_a_payer(spark, id_type):
    def cast_user_id(df):
        return df.withColumn("user_id", col("user_id").cast(id_type))

    players = cast_user_id(
        make_source_df(spark, "players", [(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 1, 1)])
    )
    below_threshold = [
        *make_regular_purchases(4, 9, purchases=24),
        {"user_id": 4, "amount": "0"},
    ]
    purchases = cast_user_id(
        log(
            spark,
            *make_regular_purchases(1, 7),
            *make_regular_purchases(2, 3),
            *make_regular_purchases(3, 1),
            *below_threshold
        )
    )
    tiers = frequency.assign_buyer_tiers(players, purchases)
    assert collect_sorted_rows(tiers, "gap_days", "tier") == [
        (1, "high"),
        (3, "moderate"),
        (7, "low"),
    ]
    actual = [row.tier for row in frequency.tier_summary(players, purchases).collect()]
    assert actual == ["high", "low"]


def test_gap_of_exactly_30_minutes_continues_session(spark):
    timestamps = ["2024-01-01 23:45", "2024-01-02 00:15", "2024-01-02 00:45:00.000001"]
    sessions = activity.sessionize(log(spark, *({"at": ts} for ts in timestamps)))
    actual = collect_sorted_rows(sessions, "session_no", "step_no", "session_spend")
    assert actual == [(1, 1, 10), (1, 2, 20), (2, 1, 10)]


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (queries.item_popularity, "sales", True),
        (queries.segment_activity, "buyers", True),
        (queries.purchase_frequency_tiers, "gap_days_avg", False),
    ],
)
def test_reports_are_sorted(spark, small_dir, report, column, descending):
    values = [row[column] for row in report(spark, small_dir).collect()]
    assert len(values) > 1
    assert values == sorted(values, reverse=descending)
