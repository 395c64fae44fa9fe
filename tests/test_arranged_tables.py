"""Tests that bucketing and year partitioning preserve results with fewer shuffles and file scans."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error, year

from marketlens.catalog import load_reference_sql, get_jobs
from marketlens.listings.sample import Market, build_sample
from marketlens.plans.requests import REPORTS
from marketlens.purchases.terms import transactions
from marketlens.sources.layouts import VERSIONS_SCHEMA, Layout, PublishError, publish
from marketlens.sources.stored import KeyedTable, save
from marketlens.sources.tables import (
    catalog_source,
    read_table,
    read_tables,
    table_path,
)
from marketlens.warehouse.arranged_load import (
    choose_bucket_count,
    load_bucketed_tables,
    plan_layouts,
)
from marketlens.warehouse.queries import arranged_table_load
from tests.support import (
    assert_same_rows,
    make_source_df,
    get_physical_plan,
    purchase,
    run_and_sum_metric,
    run_sql,
    settings,
    collect_sorted_rows,
)

# The sample tables are so small that Spark would otherwise broadcast them.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("arranged") / "it's loaded")
    arranged_table_load(
        spark, awkward_dir, output_dir, buckets=2, output_schema="arranged"
    )
    return output_dir


@pytest.fixture(params=["folder", "catalog"])
def source(request, loaded):
    return loaded if request.param == "folder" else catalog_source("arranged")


def test_reports_on_bucketed_tables_match_reference_sql(
    spark, awkward_dir, loaded, pool
):
    def check_report(name):
        job = get_jobs()[name]
        assert_same_rows(
            job(spark, loaded), run_sql(awkward_dir, load_reference_sql(job))
        )

    list(
        pool.map(
            check_report,
            [*REPORTS, "advertised_units", "study_year_listings", "listing_calendar"],
        )
    )


def test_listings_join_units_without_a_shuffle(spark, source):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(get_jobs()["advertised_units"](spark, source))
    assert "SortMergeJoin [listing_id" in plan
    assert "Exchange" not in plan


def test_market_sample_is_built_without_a_shuffle(spark, source):
    market = Market.read(spark, source)
    # The merge hint simulates listings too large to broadcast; lookup tables are still broadcast.
    plan = get_physical_plan(
        build_sample(replace(market, listings=market.listings.hint("merge")))
    )
    assert "SortMergeJoin [listing_id" in plan
    assert "hashpartitioning" not in plan


def test_purchases_are_deduplicated_without_a_shuffle(spark, source):
    assert "Exchange" not in get_physical_plan(
        transactions(read_table(spark, source, "purchases"))
    )


def test_each_bucket_has_one_sorted_file_per_year(loaded):
    [version_dir] = Path(loaded, "listings").glob("0*")
    for partition_dir in version_dir.glob("published_year=*"):
        files = list(partition_dir.glob("*.parquet"))
        assert len(files) <= 2
        for file in files:
            ids = pq.ParquetFile(file).read()["listing_id"].to_pylist()
            assert ids == sorted(ids)


def test_report_year_filter_prunes_partitions(spark, loaded, source):
    listings_df = get_jobs()["study_year_listings"](spark, source, years=(2017, 2017))
    partition_files = list(
        Path(loaded, "listings").glob("*/published_year=2017/*.parquet")
    )
    assert run_and_sum_metric(listings_df, "numFiles") == len(partition_files) > 0
    plan = get_physical_plan(
        get_jobs()["listing_seasonality"](spark, source, years=(2016, 2017))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*published_year#\d+ >= 2016[^]]*<= 2017", plan
    )


def test_year_filter_prunes_plain_parquet_partitions_and_includes_last_microsecond(
    spark, tmp_path
):
    timestamps = [
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-12-31 23:59:59.999999",
        None,
    ]
    purchases_df = make_source_df(
        spark, "purchases", [purchase(n, at=ts) for n, ts in enumerate(timestamps)]
    )
    with_year_df = purchases_df.withColumn(
        "purchased_year", year("purchased_at")
    ).coalesce(1)
    with_year_df.write.partitionBy("purchased_year").parquet(
        table_path(tmp_path, "purchases")
    )
    result_df = read_table(spark, tmp_path, "purchases", years=(2023, 2023))
    assert run_and_sum_metric(result_df, "numFiles") == 1
    assert collect_sorted_rows(result_df, "txn_id") == [(1,), (2,)]
    assert_same_rows(read_table(spark, tmp_path, "purchases"), purchases_df.toArrow())


def test_data_column_is_not_mistaken_for_year_partition_column(spark, tmp_path):
    purchases_df = make_source_df(spark, "purchases", [purchase(1)]).withColumn(
        "purchased_year", lit(1999)
    )
    purchases_df.write.parquet(table_path(tmp_path, "purchases"))
    publish(purchases_df, f"{tmp_path}/stored", "misleading", "purchases")
    for source in (tmp_path, f"{tmp_path}/stored", catalog_source("misleading")):
        assert read_table(spark, source, "purchases", years=(2024, 2024)).count() == 1


def test_dropped_catalog_tables_are_reregistered_with_their_layout(spark, loaded, pool):
    expected = get_jobs()["advertised_units"](spark, loaded).toArrow()
    for table in spark.catalog.listTables(VERSIONS_SCHEMA):
        spark.sql(f"DROP TABLE {VERSIONS_SCHEMA}.{table.name}")
    with settings(spark, NO_BROADCAST_CONF):
        for joined_df in list(
            pool.map(lambda _: get_jobs()["advertised_units"](spark, loaded), range(3))
        ):
            assert "Exchange" not in get_physical_plan(joined_df)
            assert_same_rows(joined_df, expected)
    assert len(spark.catalog.listTables(VERSIONS_SCHEMA)) == 2


def test_load_replaces_table_atomically(spark, tmp_path):
    def load_purchases(df):
        load_bucketed_tables(
            spark, {"purchases": df}, str(tmp_path), buckets=2, schema="reloaded"
        )

    def read_txn_ids():
        sources = str(tmp_path), catalog_source("reloaded")
        return [
            collect_sorted_rows(read_table(spark, src, "purchases"), "txn_id")
            for src in sources
        ]

    load_purchases(make_source_df(spark, "purchases", [purchase(1)]))
    updated_df = make_source_df(spark, "purchases", [purchase(2, at="2025-01-01")])
    with pytest.raises(Exception, match="stopped halfway"):
        load_purchases(
            updated_df.repartition(1).withColumn(
                "item_id", raise_error("stopped halfway") + 1
            )
        )
    assert read_txn_ids() == [[(1,)]] * 2
    load_purchases(updated_df)
    assert read_txn_ids() == [[(2,)]] * 2


def test_tables_with_same_key_share_bucket_count_of_largest(spark, small_dir):
    assert [
        choose_bucket_count(row_count, 6) for row_count in (0, 10**8, 10**15)
    ] == [8, 16, 65_536]
    tables = read_tables(spark, small_dir, ["units", "cities"])
    layouts = plan_layouts(spark, {**tables, "listings": spark.range(2 * 10**9)})
    assert layouts == {
        "listings": Layout("listing_id", 256, "published_on"),
        "units": Layout("listing_id", 256),
        "cities": Layout(),
    }


def test_read_table_accepts_plain_tables_and_rejects_keyed_tables(spark, tmp_path):
    segments_df = make_source_df(spark, "segments", [(1, "elf")])
    save(segments_df, f"{tmp_path}/plain/segments")
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/plain", "segments")) == [
        (1, "elf")
    ]
    KeyedTable(spark, f"{tmp_path}/keyed/segments", ["segment_id"]).upsert(segments_df)
    with pytest.raises(ValueError, match="KeyedTable"):
        read_table(spark, f"{tmp_path}/keyed", "segments")


def test_publish_overwrites_table_schema(spark, tmp_path):
    for statement in (
        "SELECT 1 AS old",
        "SELECT 0.5D AS zero_share",
        "SELECT 1D AS zero_share",
    ):
        publish(spark.sql(statement), str(tmp_path), "changing", "report")
        assert_same_rows(spark.table("changing.report"), spark.sql(statement).toArrow())
    assert len(spark.catalog.listTables("changing")) == 1


def test_publish_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(PublishError, match="managed"):
        publish(spark.range(1), str(tmp_path), "default", "precious")
    assert spark.table("precious").count() == 3
    assert not list(tmp_path.iterdir())
