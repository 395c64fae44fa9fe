"""Tests that incremental loads match a full load and rewrite only changed year partitions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from marketlens.purchases.terms import transactions
from marketlens.sources import stored
from marketlens.sources.fingerprints import fingerprint
from marketlens.sources.layouts import (
    VERSIONS_SCHEMA,
    ManagedLayoutTable,
    Layout,
    compute_year_digests,
)
from marketlens.sources.tables import catalog_source, read_table, read_tables
from marketlens.warehouse.arranged_load import load_bucketed_tables, plan_layouts
from tests.support import (
    make_source_df,
    get_physical_plan,
    purchase,
    run_and_sum_metric,
    stopping,
    collect_sorted_rows,
)

SCHEMA = "refreshed"
OLD = purchase(1, at="2022-05-01")
RECENT = purchase(2, at="2023-05-01")
UNDATED_PURCHASE = purchase(3, at=None)
PURCHASE_ROWS = [OLD, RECENT, UNDATED_PURCHASE]
NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def folder(spark, tmp_path):
    """Return a directory preloaded with `PURCHASE_ROWS`."""
    output_dir = tmp_path / "it's loaded"
    load(spark, output_dir, PURCHASE_ROWS)
    return output_dir


def load(spark, folder, rows, buckets=2):
    tables = {"purchases": make_source_df(spark, "purchases", rows)}
    load_bucketed_tables(spark, tables, str(folder), buckets, SCHEMA)


def get_years_by_version(folder):
    """Return the year partitions stored in each table version."""
    versions = sorted(Path(folder, "purchases").glob("0*"))
    return [
        sorted(year.name.partition("=")[2] for year in version.glob("*=*"))
        for version in versions
    ]


def assert_stored_purchases(spark, folder, rows):
    expected = collect_sorted_rows(make_source_df(spark, "purchases", rows))
    for source in (str(folder), catalog_source(SCHEMA)):
        assert collect_sorted_rows(read_table(spark, source, "purchases")) == expected


@pytest.mark.parametrize(
    ("log", "years"),
    [
        pytest.param(
            [*PURCHASE_ROWS, purchase(4, at="2024-01-01")], ["2024"], id="a new year"
        ),
        pytest.param([*PURCHASE_ROWS, RECENT, RECENT], ["2023"], id="repeated rows"),
        pytest.param(
            [OLD, purchase(2, at=None), UNDATED_PURCHASE],
            [NULL_YEAR_PARTITION],
            id="a date withdrawn",
        ),
        pytest.param([RECENT, UNDATED_PURCHASE], [], id="a year removed"),
        pytest.param([], [], id="everything removed"),
    ],
)
def test_only_changed_year_partitions_are_written(spark, folder, log, years):
    load(spark, folder, log)
    assert get_years_by_version(folder) == [
        ["2022", "2023", NULL_YEAR_PARTITION],
        years,
    ]
    assert_stored_purchases(spark, folder, log)


def test_unchanged_rows_are_rewritten_only_when_layout_changes(spark, folder):
    load(spark, folder, PURCHASE_ROWS[::-1], buckets=None)
    assert len(get_years_by_version(folder)) == 1
    load(spark, folder, PURCHASE_ROWS, buckets=4)
    assert get_years_by_version(folder) == [["2022", "2023", NULL_YEAR_PARTITION]] * 2


def test_multi_version_table_keeps_bucketing_and_pruning_in_new_catalog(spark, folder):
    rows = list(PURCHASE_ROWS)
    for txn_id, day in enumerate(["2023-06-01", "2023-07-01", "2024-01-01"], 4):
        rows.append(purchase(txn_id, at=day))
        load(spark, folder, rows)
    for table in spark.catalog.listTables(VERSIONS_SCHEMA):
        spark.sql(f"DROP TABLE {VERSIONS_SCHEMA}.{table.name}")
    assert_stored_purchases(spark, folder, rows)
    assert "Exchange" not in get_physical_plan(
        transactions(read_table(spark, folder, "purchases"))
    )
    assert (
        run_and_sum_metric(
            read_table(spark, folder, "purchases", years=(2022, 2022)), "numFiles"
        )
        == 1
    )
    active_versions = ManagedLayoutTable(spark, f"{folder}/purchases").folders()
    assert [
        int(Path(version).name.partition("-")[0]) for version in active_versions
    ] == [0, 2, 3]


def test_reload_interrupted_before_commit_leaves_table_unchanged(spark, folder):
    rows = [OLD, purchase(2, at="2024-05-01"), UNDATED_PURCHASE]
    with stopping(stored, "write_text", 1):
        load(spark, folder, rows)
    assert_stored_purchases(spark, folder, PURCHASE_ROWS)
    load(spark, folder, rows)
    assert_stored_purchases(spark, folder, rows)


def test_unpartitioned_table_keeps_its_fingerprint_until_a_row_changes(
    spark, small_dir, tmp_path
):
    def load_units(df):
        return load_bucketed_tables(spark, {"units": df}, str(tmp_path), buckets=2)[
            "units"
        ]

    units_df = read_table(spark, small_dir, "units")
    initial_fingerprint = fingerprint(load_units(units_df))
    assert initial_fingerprint is not None
    assert fingerprint(load_units(units_df.repartition(3))) == initial_fingerprint
    updated_df = units_df.withColumn("area", col("area") + 1)
    reloaded_df = load_units(updated_df)
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(updated_df)
    assert fingerprint(reloaded_df) != initial_fingerprint


def test_key_type_change_rewrites_all_partitions(spark, folder):
    string_key_df = make_source_df(spark, "purchases", PURCHASE_ROWS).withColumn(
        "item_id", lit(None).cast("string")
    )
    for df in (
        string_key_df.withColumn("item_id", lit(None).cast("bigint")),
        string_key_df,
    ):
        load_bucketed_tables(spark, {"purchases": df}, str(folder))
    assert get_years_by_version(folder) == [["2022", "2023", NULL_YEAR_PARTITION]] * 3


def test_digest_is_sensitive_to_null_position(spark):
    dfs = (
        spark.createDataFrame([row], "a int, b int") for row in [(1, None), (None, 1)]
    )
    first_digests, second_digests = (compute_year_digests(df, None) for df in dfs)
    assert first_digests.keys() == second_digests.keys()
    assert first_digests != second_digests


def test_bucket_count_is_reused_until_a_table_outgrows_it(spark, small_dir):
    previous_layouts = [Layout("listing_id", 6), Layout("txn_id", 6, "purchased_at")]
    tables = {
        **read_tables(spark, small_dir, ["listings"]),
        "purchases": spark.range(2 * 10**9),
    }
    layouts = plan_layouts(spark, tables, earlier=previous_layouts)
    assert [layout.buckets for layout in layouts.values()] == [6, 256]
