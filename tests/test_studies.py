"""Study runs save the same reports that the individual jobs return."""

import pytest
from pyspark.sql.functions import lpad

from marketlens.catalog import load_reference_sql, get_jobs
from marketlens.plans.queries import (
    catalog_studies,
    listing_study_run,
    purchase_study_run,
    study_threshold_sweep,
)
from marketlens.sources.layouts import publish
from marketlens.sources.stored import StoredTable
from marketlens.sources.tables import BASE_TABLES, SchemaError, read_table
from tests.support import assert_same_rows, run_sql, stopping, collect_sorted_rows

parametrize_studies = pytest.mark.parametrize(
    ("study", "size"), [(listing_study_run, 4), (purchase_study_run, 9)]
)


def assert_totals_match_saved_output(spark, totals_df, data_dir, output_dir):
    expected = {}
    for report_dir in output_dir.iterdir():
        report = run_sql(data_dir, load_reference_sql(get_jobs()[report_dir.name]))
        assert_same_rows(StoredTable(spark, str(report_dir)).read(), report)
        for field in report.schema:
            if field.type != "string":
                values = report[field.name].drop_null().to_pylist()
                total = pytest.approx(float(sum(values))) if values else None
                expected[report_dir.name, field.name] = (
                    len(report),
                    len(values),
                    total,
                )
    assert {row[:2]: row[2:] for row in collect_sorted_rows(totals_df)} == expected


@parametrize_studies
def test_rerun_after_failure_completes_all_reports(
    spark, awkward_dir, tmp_path, study, size
):
    with stopping(StoredTable, "replace", at_call=3):
        study(spark, awkward_dir, str(tmp_path))
    totals_df = study(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == size
    assert_totals_match_saved_output(spark, totals_df, awkward_dir, tmp_path)


@parametrize_studies
def test_empty_reports_still_have_control_totals(
    spark, empty_dir, tmp_path, study, size
):
    totals_df = study(spark, empty_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == size
    assert_totals_match_saved_output(spark, totals_df, empty_dir, tmp_path)


def test_catalog_tables_with_string_keys_produce_same_reports(
    spark, small_dir, tmp_path
):
    for table in BASE_TABLES:
        df = read_table(spark, small_dir, table)
        string_keys = {
            key: lpad(key, 20, "0") for key in df.columns if key.endswith("_id")
        }
        publish(df.withColumns(string_keys), f"{tmp_path}/in", "inputs", table)
    output_dir = tmp_path / "out"
    stale_df = spark.sql("SELECT 9D AS zero_share")
    assert (
        publish(stale_df, str(output_dir), "outputs", "purchase_zero_share").count()
        == 1
    )

    totals_df = catalog_studies(spark, str(output_dir), "inputs", "inputs", "outputs")
    assert len(spark.catalog.listTables("outputs")) == 13
    assert_totals_match_saved_output(spark, totals_df, small_dir, output_dir)
    publish(stale_df, f"{tmp_path}/other", "lacking", "listings")
    with pytest.raises(SchemaError, match="listing_id"):
        catalog_studies(spark, str(output_dir), "lacking", "inputs", "outputs")


def test_each_scenario_overrides_its_threshold_in_every_report(
    spark, small_dir, tmp_path
):
    sql_replacements = {
        "default": {},
        "years": {"2015": "2016", "2018": "2017"},
        "prices": {"20000 AND 340000": "40000 AND 200000"},
        "towns": {"OVER () / 2": "OVER () / 4"},
        "regulars": {">= 25": ">= 10"},
    }
    totals = study_threshold_sweep(spark, small_dir, str(tmp_path)).collect()
    expected = {}
    for scenario, report in {row[:2] for row in totals}:
        sql = load_reference_sql(get_jobs()[report])
        for old, new in sql_replacements[scenario].items():
            sql = sql.replace(old, new)
        expected[scenario, report] = run_sql(small_dir, sql)
    assert len(expected) == 25
    for scenario, report, column, row_count, *sums in totals:
        values, default_values = (
            expected[key, report][column].to_pylist() for key in (scenario, "default")
        )
        assert row_count == len(values)
        assert sums == pytest.approx(
            [sum(filter(None, values)), sum(filter(None, default_values))]
        )
    assert {row.scenario for row in totals if row.total != row.default_total} >= {
        "years",
        "towns",
    }
    [(settings,)] = collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/regulars/settings").read()
    )
    assert '"min_purchases": 10' in settings
