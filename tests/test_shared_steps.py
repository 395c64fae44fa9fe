"""Verify that steps shared across requests are computed once and never served stale."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketlens.catalog import load_reference_sql
from marketlens.plans.queries import catalog_report
from marketlens.plans.requests import REPORTS
from marketlens.session import run_concurrently
from marketlens.sources.layouts import publish
from marketlens.sources.scratch import materialize
from marketlens.sources.steps import SharedSteps
from marketlens.sources.tables import BASE_TABLES, read_table
from tests.support import (
    assert_same_rows,
    append_source_file,
    purchase,
    run_sql,
    collect_sorted_rows,
)

# Each entry holds a report, its thresholds, and the (old, new) SQL substitution that applies them.
REQUESTS = [
    ("listing_seasonality", {"years": (2017, 2018)}, "2015", "2017"),
    ("listing_seasonality", {}, "", ""),
    ("listing_duration_profile", {}, "", ""),
    ("listing_city_scorecard", {"town_share": 1 / 3}, "OVER () / 2", "OVER () / 3"),
    ("listing_city_variation", {}, "", ""),
    ("purchase_frequency_tiers", {}, "", ""),
    ("purchase_frequency_tiers", {"min_purchases": 15}, ">= 25", ">= 15"),
    ("payer_activity", {}, "", ""),
    ("segment_activity", {}, "", ""),
]


@pytest.fixture
def stored(monkeypatch):
    """Record the DataFrames materialized as shared steps."""
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("marketlens.sources.steps.materialize", materialize_and_record)
    return materialized_dfs


def test_requests_materialize_sample_and_summary_once(
    spark, small_dir, tmp_path, stored
):
    def publish_table(table_name):
        publish(
            read_table(spark, small_dir, table_name),
            f"{tmp_path}/in",
            "series",
            table_name,
        )

    run_concurrently(spark, publish_table, BASE_TABLES)
    schemas = "series", "series", "served"
    with SharedSteps() as steps:
        for report, thresholds, old_sql, new_sql in REQUESTS:
            catalog_report(
                spark, str(tmp_path), report, *schemas, steps=steps, **thresholds
            )
            reference_sql = load_reference_sql(REPORTS[report]).replace(
                old_sql, new_sql
            )
            assert_same_rows(
                spark.table(f"served.{report}"), run_sql(small_dir, reference_sql)
            )
        files = [Path(urlparse(file).path) for df in stored for file in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert len(stored) == 2
    assert not any(file.exists() for file in files)
    assert spark.table("served.segment_activity").count() > 0


def test_step_is_recomputed_when_plan_or_input_files_change(spark, tmp_path, stored):
    def collect_txn_ids(steps, min_txn_id):
        purchases_df = read_table(spark, tmp_path, "purchases")
        return collect_sorted_rows(
            steps.share(
                purchases_df.filter(purchases_df.txn_id >= min_txn_id), purchases_df
            ),
            "txn_id",
        )

    append_source_file(tmp_path, "purchases", [purchase(1), purchase(2)])
    with SharedSteps() as steps:
        assert collect_txn_ids(steps, 2) == collect_txn_ids(steps, 2) == [(2,)]
        assert len(stored) == 1
        assert collect_txn_ids(steps, 1) == [(1,), (2,)]
        append_source_file(tmp_path, "purchases", [purchase(3)])
        assert collect_txn_ids(steps, 2) == [(2,), (3,)]


def test_source_without_fingerprint_is_not_cached(spark):
    source_df = spark.range(3)
    with SharedSteps() as steps:
        assert steps.share(source_df, source_df) is source_df
