"""Stages that buffer rows in memory scale by task count rather than task size as the data grows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketlens.catalog import load_reference_sql, get_jobs
from marketlens.operators import neighbours, partitions
from marketlens.purchases.buyers import summarise_players
from marketlens.purchases.spend import build_sales_cube
from marketlens.purchases.terms import transactions
from tests.support import (
    assert_same_rows,
    make_source_df,
    get_physical_plan,
    purchase,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("large_data_paths")

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", TASK_ROWS)


def run_and_verify_job(spark, data_dir, job_name):
    """Run a job, check it against its reference SQL and return the result."""
    result_df = get_jobs()[job_name](spark, data_dir)
    assert_same_rows(
        result_df, run_sql(data_dir, load_reference_sql(get_jobs()[job_name]))
    )
    return result_df


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("name", ["purchase_amount_tiles", "purchase_gaps"])
def test_slices_are_not_coalesced_into_large_partitions(spark, small_dir, name):
    assert (
        get_max_partition_size(run_and_verify_job(spark, small_dir, name))
        < 4 * TASK_ROWS
    )


def get_txn_shuffle_partition_counts(df):
    """Return the explicit partition counts of the shuffles on txn_id in the physical plan."""
    shuffle_pattern = r"hashpartitioning\(txn_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    return [int(count) for count in re.findall(shuffle_pattern, get_physical_plan(df))]


@pytest.mark.parametrize("tasks", [300, 600])
def test_player_summary_scales_txn_shuffle_partitions_with_row_count(spark, tasks):
    purchases_df = make_source_df(
        spark, "purchases", map(purchase, range(tasks * TASK_ROWS))
    )
    players_df = make_source_df(spark, "players", [(1, 1, 1)])
    segments_df = make_source_df(spark, "segments", [])
    assert get_txn_shuffle_partition_counts(
        summarise_players(players_df, segments_df, purchases_df)
    ) == [tasks]


def test_player_summary_matches_reference_with_small_partitions(spark, awkward_dir):
    run_and_verify_job(spark, awkward_dir, "player_purchase_summary")


def test_long_session_is_numbered_across_small_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, purchases=map(purchase, range(20 * TASK_ROWS)))
    assert (
        get_max_partition_size(run_and_verify_job(spark, data_dir, "purchase_sessions"))
        < 4 * TASK_ROWS
    )


def test_ledger_deduplicates_in_small_partitions(spark, tmp_path):
    purchases = [purchase(n // 2, amount=str(n // 100)) for n in range(20 * TASK_ROWS)]
    assert (
        get_max_partition_size(
            transactions(make_source_df(spark, "purchases", purchases))
        )
        < TASK_ROWS
    )
    run_and_verify_job(
        spark, write_tables(tmp_path, purchases=purchases), "purchase_ledger_export"
    )


def test_sales_cube_scales_partitions_with_per_user_grouping_sets(spark, awkward_dir):
    purchases_df = make_source_df(
        spark, "purchases", map(purchase, range(100 * TASK_ROWS))
    )
    plan = get_physical_plan(
        build_sales_cube(purchases_df, make_source_df(spark, "players", [(1, 1, 1)]))
    )
    assert re.search(r"hashpartitioning\(user_id#\w+, 400\), REPARTITION_BY_NUM", plan)
    run_and_verify_job(spark, awkward_dir, "purchase_sales_cube")


def test_skewed_value_at_search_boundary_is_ranked_once(spark, monkeypatch):
    def spy_top_per_group(df, *args):
        if "_eligible" in df.columns:
            boundary_counts.append(df.filter("NOT _eligible").count())
        return original_top_per_group(df, *args)

    boundary_counts = []
    original_top_per_group = neighbours.top_per_group
    monkeypatch.setattr(neighbours, "top_per_group", spy_top_per_group)
    candidates_df = spark.range(1000).selectExpr(
        "id",
        "1 AS city",
        "double(id % 20) AS area",
        "date_from_unix_date(int(id / 20)) AS day",
    )
    search = neighbours.NeighbourSearch(["city"], "area", "day", "id", 1, 365, 4)
    result_df = search.run(candidates_df.filter("id = 990"), candidates_df)
    assert result_df.first().neighbours[0].candidate.id == 990
    assert boundary_counts == [2]
