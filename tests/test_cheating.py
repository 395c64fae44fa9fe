"""Tests for cheating classification against moderator labels, which the job never reads."""

from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from marketlens.models.suspicion import compute_suspicion_scores
from marketlens.operators import ordering
from marketlens.quality import cheating
from marketlens.quality.cheating import classify_cheating
from marketlens.quality.queries import held_account_kinds
from marketlens.sources.tables import read_table
from tests.support import make_source_df, purchase, collect_sorted_rows


def test_classification_matches_most_moderator_labels(spark, large_dir):
    reviews_df = spark.read.parquet(f"{large_dir}/account_reviews.parquet").toDF(
        "user_id", "review"
    )
    accounts_pdf = (
        held_account_kinds(spark, large_dir).join(reviews_df, "user_id").toPandas()
    )
    recall = (
        (accounts_pdf["kind"] == accounts_pdf["review"])
        .groupby(accounts_pdf["review"])
        .mean()
    )
    assert recall["cleared"] > 0.9, recall.to_dict()
    assert recall.min() > 0.6, recall.to_dict()


def test_every_cheating_type_scores_higher_than_cleared_accounts(spark, large_dir):
    held_purchases_df = read_table(
        spark, large_dir, "purchases", stored_as="held_purchases"
    )
    players_df = read_table(spark, large_dir, "players")
    reviews_df = spark.read.parquet(f"{large_dir}/account_reviews.parquet")
    accounts_pdf = (
        compute_suspicion_scores(held_purchases_df, players_df)
        .join(reviews_df, "user_id")
        .toPandas()
    )
    scores = {
        label: group.to_numpy()
        for label, group in accounts_pdf.groupby("kind")["score"]
    }
    cleared_scores = scores.pop("cleared")
    auc_by_label = {
        label: (cheat_scores[:, None] > cleared_scores).mean()
        for label, cheat_scores in scores.items()
    }
    assert min(auc_by_label.values()) > 0.8, auc_by_label


def test_account_with_null_timestamps_and_amounts_is_cleared(spark):
    rows = [
        *[purchase(1, item_id=None, amount=None, at=None)] * 2,
        purchase(2, user_id=None),
    ]
    result_df = classify_cheating(make_source_df(spark, "purchases", rows))
    assert collect_sorted_rows(result_df) == [(1, 1, 0, 0, 0, 0, "cleared")]


@pytest.mark.parametrize("slice_rows", [2, 1000])
def test_regular_purchase_intervals_are_counted_in_one_pass(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(cheating, "user_timelines", Mock(wraps=cheating.user_timelines))
    minute_offsets = [0, 10, 20, 30, 31, 32, 90, 90, 90, 100, 110]
    noon = datetime(2024, 1, 1, 12)
    rows = [
        purchase(n, at=noon + timedelta(minutes=offset))
        for n, offset in enumerate(minute_offsets)
    ]
    result_df = classify_cheating(
        make_source_df(spark, "purchases", [*rows, purchase(99, at=None)])
    )
    assert collect_sorted_rows(result_df, "transactions", "even_pauses") == [(12, 4)]
    assert cheating.user_timelines.call_count == 1
