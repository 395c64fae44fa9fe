"""Tests for running individual reports by name on catalog tables with string keys."""

import pytest
from pyspark.sql.functions import lpad

from marketlens.catalog import load_reference_sql
from marketlens.cli import main
from marketlens.plans.queries import catalog_report
from marketlens.plans.requests import REPORTS, published_totals
from marketlens.session import run_concurrently
from marketlens.sources.layouts import publish
from marketlens.sources.tables import (
    BASE_TABLES,
    MARKET_TABLES,
    SchemaError,
    catalog_source,
    read_table,
)
from tests.support import assert_same_rows, make_source_df, run_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def schemas(spark, small_dir, tmp_path_factory):
    database_dir = str(tmp_path_factory.mktemp("database"))

    def publish_table(table):
        df = read_table(spark, small_dir, table)
        # Left-pad the string keys so they sort in numeric order and break ties the same way.
        padded_keys = {
            key: lpad(key, 20, "#") for key in df.columns if key.endswith("_id")
        }
        schema = "flats" if table in MARKET_TABLES else "shop"
        publish(df.withColumns(padded_keys), database_dir, schema, table)

    run_concurrently(spark, publish_table, BASE_TABLES)
    return "flats", "shop"


def test_every_report_runs_standalone_on_string_keys(spark, small_dir, schemas, pool):
    def check_report(job):
        assert_same_rows(
            job(spark, catalog_source(*schemas)),
            run_sql(small_dir, load_reference_sql(job)),
        )

    assert len(list(pool.map(check_report, REPORTS.values()))) == 13


def test_threshold_overrides_apply_without_affecting_other_reports(
    spark, small_dir, schemas, pool, tmp_path
):
    requests = {
        "listing_seasonality": ({"years": (2017, 2018)}, "2015", "2017"),
        "listing_city_scorecard": ({"town_share": 1 / 3}, "OVER () / 2", "OVER () / 3"),
        "purchase_frequency_tiers": ({"min_purchases": 15}, ">= 25", ">= 15"),
    }

    def run_report(report, **thresholds):
        return catalog_report(
            spark, str(tmp_path), report, *schemas, "asked", **thresholds
        )

    def check_report(report):
        thresholds, default_sql, override_sql = requests[report]
        run_report(report, **thresholds)
        statement = load_reference_sql(REPORTS[report])
        assert default_sql in statement
        expected = run_sql(small_dir, statement.replace(default_sql, override_sql))
        assert_same_rows(spark.table(f"asked.{report}"), expected)

    run_report("listing_city_scorecard")
    variation_totals = collect_sorted_rows(run_report("listing_city_variation"))
    list(pool.map(check_report, requests))
    totals = collect_sorted_rows(published_totals(spark, "asked"))
    assert [row for row in totals if row[0] not in requests] == variation_totals


def test_report_requires_only_its_input_tables(spark, tmp_path, capsys):
    publish(
        make_source_df(spark, "players", [(1, 1, 1), (2, 1, 0)]),
        f"{tmp_path}/in",
        "bare",
        "players",
    )
    command = ["run", "catalog_report", str(tmp_path), "--game-schema", "bare"]
    main([*command, "--output-schema", "bare_reports", "--report", "payer_share"])
    assert collect_sorted_rows(spark.table("bare_reports.payer_share")) == [(2, 1, 0.5)]
    with pytest.raises(SchemaError, match="no table purchases in the schemas bare"):
        main([*command, "--report", "payer_activity"])
    with pytest.raises(SystemExit):
        main(command)
    assert "needs: --report" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("report", "thresholds", "complaint"),
    [
        ("payers", {}, "no report payers"),
        ("payer_share", {"years": (2018, 2015)}, "backwards"),
        ("listing_seasonality", {"years": (0, 2015)}, "Years must"),
        ("listing_city_scorecard", {"town_share": 1.5}, "share of towns"),
        ("purchase_frequency_tiers", {"min_purchases": 0}, "at least one"),
    ],
)
def test_invalid_request_publishes_nothing(
    spark, schemas, tmp_path, report, thresholds, complaint
):
    with pytest.raises(ValueError, match=complaint):
        catalog_report(spark, str(tmp_path), report, *schemas, "refused", **thresholds)
    assert not spark.catalog.databaseExists("refused")
    assert not list(tmp_path.iterdir())


def test_table_lookup_uses_first_matching_schema_and_supports_views(spark, schemas):
    spark.sql("CREATE SCHEMA overlay")
    spark.sql(
        "CREATE VIEW overlay.players AS SELECT 'a' user_id, 'b' segment_id, '1' payer"
    )
    source = catalog_source("missing", "overlay", *schemas)
    assert collect_sorted_rows(read_table(spark, source, "players")) == [("a", "b", 1)]
    assert read_table(spark, source, "segments").count() > 1
