"""Verify the physical plan properties required to scale to large datasets."""

import re
from dataclasses import replace
from functools import partial

import pytest

from marketlens.catalog import get_jobs
from marketlens.listings.sample import Market, build_sample
from marketlens.operators import joins
from marketlens.purchases import amounts, items
from marketlens.sources.tables import read_table, read_tables
from tests.support import settings, track_rows_read


@pytest.fixture
def plan(spark, large_dir, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            get_jobs()[name](spark, large_dir).explain()
        return capsys.readouterr().out

    return explain


def test_sample_pushes_down_filters_and_uses_inner_joins(plan):
    plan_text = plan("listing_sample")
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan_text))
    assert "LessThan(area," in pushed_filters
    assert "EqualTo(settlement_type,town)" in pushed_filters
    assert "LeftOuter" not in plan_text


def test_bucketed_listings_join_without_shuffle(spark, small_dir, capsys):
    market = Market.read(spark, small_dir)
    market.listings.write.bucketBy(4, "listing_id").saveAsTable("listings")
    market.units.write.bucketBy(4, "listing_id").saveAsTable("units")
    # The merge hint simulates a table that is too large to broadcast.
    listings_df = spark.table("listings").hint("merge")
    build_sample(
        replace(market, listings=listings_df, units=spark.table("units"))
    ).explain()
    plan_text = capsys.readouterr().out
    assert "SortMergeJoin [listing_id" in plan_text
    assert "hashpartitioning" not in plan_text


def test_year_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(published_on,2015-01-01)" in plan("listing_seasonality")


def test_anomaly_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: \[Or\(.*IsNull\(purchased_at", plan("purchase_anomaly_rows")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("purchase_anomaly_counts", "amount:decimal(18,2)"),
        ("segment_activity", "user_id:bigint,amount:decimal(18,2)"),
    ],
)
def test_purchases_are_scanned_once_with_column_pruning(plan, name, columns):
    assert re.findall(r"purchases.parquet.*ReadSchema: struct<(.*)>", plan(name)) == [
        columns
    ]


@pytest.mark.parametrize(
    "name", ["purchase_gaps", "purchase_sessions", "purchase_amount_tiles"]
)
def test_rows_are_shuffled_by_slice(plan, name):
    assert re.search(r"hashpartitioning\([^)]*_slice", plan(name))


def test_group_means_avoid_windows_cross_joins_and_python_udfs(plan):
    plan_text = plan("purchase_amount_context")
    assert not re.search("Window|NestedLoop|Cartesian|EvalPython", plan_text)


def test_purchase_scan_counts_including_planning_scans(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    purchases_df = read_table(spark, small_dir, "purchases")
    dimensions = read_tables(spark, small_dir, ["shop_items", "players"])
    reports = [
        partial(items.popularity, **dimensions),
        amounts.amount_context,
        amounts.amount_summary,
    ]
    for report, expected_scans in zip(reports, [1, 2, 1]):
        tracked_df, rows_read = track_rows_read(purchases_df)
        report(purchases=tracked_df).toArrow()
        assert rows_read.value == expected_scans * purchases_df.count()


def test_purchase_shuffles_always_use_salted_keys(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchanges = re.findall(
            "Exchange hashpartitioning.*", plan("purchase_amount_context")
        )
    assert exchanges
    assert all("_salt" in exchange for exchange in exchanges)
