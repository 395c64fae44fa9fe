"""Tests that approximate results stay within their stated error bounds."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, when

from marketlens.estimates import queries, sampling, sketches
from marketlens.sources.stored import StoredTable
from marketlens.sources.tables import read_table
from tests.support import make_source_df, purchase, run_sql, collect_sorted_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir", "empty_dir"], indirect=True
)


def query_sorted_values(data_dir, query):
    """Return the sorted non-null values of the query's last column, grouped by the others."""
    groups = {}
    for row in run_sql(data_dir, query).to_pylist():
        *key, value = row.values()
        if value is not None:
            groups.setdefault(tuple(key), []).append(value)
    return {key: np.sort(values) for key, values in groups.items()}


def assert_near_rank(estimate, values, quantile):
    assert values[0] <= estimate <= values[-1]
    assert (
        np.searchsorted(values, estimate, "left")
        <= (quantile + 0.002) * len(values) + 1
    )
    assert (
        np.searchsorted(values, estimate, "right")
        >= (quantile - 0.002) * len(values) - 1
    )


@parametrize_data_dirs
def test_amount_quantiles_within_rank_error(spark, data_dir):
    exact = query_sorted_values(
        data_dir,
        "SELECT unnest(['all', strftime(purchased_at, '%Y-%m')]), amount::DOUBLE FROM purchases",
    )
    exact.pop((None,), None)
    rows = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(rows) == 7 * len(exact)
    for period, percentile, count, estimate in rows:
        assert count == len(exact[period,])
        assert_near_rank(estimate, exact[period,], percentile / 100)


@parametrize_data_dirs
def test_city_outlier_bounds_within_rank_error(spark, data_dir):
    exact = query_sorted_values(
        data_dir,
        """SELECT city_id,
                  unnest(['area', 'ceiling_height', 'unit_price']),
                  unnest([area, ceiling_height, if(area > 0, price / area, NULL)])
           FROM units LEFT JOIN listings USING (listing_id)""",
    )
    rows = collect_sorted_rows(queries.approx_outlier_bounds(spark, data_dir))
    assert len(rows) == len(exact)
    for city, measure, count, low, high in rows:
        assert count == len(exact[city, measure])
        assert_near_rank(low, exact[city, measure], 0.01)
        assert_near_rank(high, exact[city, measure], 0.99)


@pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_item_reach_within_error_bounds(spark, data_dir, tmp_path):
    exact = run_sql(
        data_dir,
        """SELECT item_id, period, count(*), count(DISTINCT user_id)
           FROM (SELECT *, strftime(purchased_at, '%Y-%m') AS m, unnest([m, m[:4], 'all']) AS period
                 FROM purchases
                 WHERE COLUMNS(['user_id', 'item_id', 'purchased_at']) IS NOT NULL)
           WHERE coalesce(amount > 0, true)
           GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    rows = collect_sorted_rows(
        queries.approx_item_reach(spark, data_dir, str(tmp_path))
    )
    assert [row[:3] for row in rows] == [tuple(row.values())[:3] for row in exact]
    buyer_counts = np.array([list(row.values())[3] for row in exact])
    errors = np.abs([row[3] for row in rows] - buyer_counts)
    assert np.sum(errors > np.maximum(0.05 * buyer_counts, 2)) <= 0.01 * len(rows)
    assert np.all(errors <= np.maximum(0.15 * buyer_counts, 4))
    assert (
        StoredTable(spark, str(tmp_path))
        .read()
        .where(length("buyers") > 9000)
        .isEmpty()
    )


@pytest.mark.parametrize("partitions", [1, 70])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, partitions):
    num_rows, row_id = 400_000, col("id")
    user_id = (
        when(row_id < 400, -1).when(row_id % 2100 == 1, -2).when(row_id % 3 == 0, -3)
    )
    purchases = spark.range(num_rows, numPartitions=partitions).select(
        coalesce(user_id, row_id).alias("user_id"),
        when(row_id % 1000 == 0, 5).alias("item_id"),
    )
    actual = {
        (kind, entity): count
        for kind, entity, count in sketches.find_heavy_hitters(purchases).collect()
    }
    expected = {
        ("user", -1): 400,
        ("user", -3): (num_rows - 400) // 3,
        ("item", 5): 400,
    }
    assert actual == pytest.approx(expected, abs=0.00025 * num_rows)


@parametrize_data_dirs
def test_stratified_sample_has_exact_size_and_is_deterministic(
    spark, data_dir, large_data_paths
):
    players = read_table(spark, data_dir, "players")
    sample = queries.player_stratified_sample(spark, data_dir)
    strata = sample.groupBy("segment_id", "payer").agg(F.count("*"), F.sum("weight"))
    assert collect_sorted_rows(strata) == [
        (segment, payer, math.ceil(size / 10), pytest.approx(size))
        for segment, payer, size in collect_sorted_rows(
            players.groupBy("segment_id", "payer").count()
        )
    ]
    assert collect_sorted_rows(
        sampling.stratified_sample(players.repartition(5))
    ) == collect_sorted_rows(sample)


def test_stratified_sample_is_uniform_and_varies_with_seed(spark):
    players = spark.range(5000).select(col("id").alias("user_id"))
    players = players.withColumns({"segment_id": lit(1), "payer": lit(0)})
    first, second = (
        set(collect_sorted_rows(sampling.stratified_sample(players, seed=seed)))
        for seed in (1, 2)
    )
    assert 200 < sum(user < 2500 for user, *_ in first) < 300
    assert len(first & second) < 100


def test_spend_intervals_match_reference_bootstrap(spark):
    rng = Random(0)

    def generate_spends(num_buyers):
        return [1 + int(rng.lognormvariate(5, 1.5)) for _ in range(num_buyers)]

    segments = {
        1: generate_spends(100),
        2: generate_spends(3000),
        3: [*generate_spends(500), 1_000_000],
        4: [70],
    }
    buyers = list(
        enumerate(
            (segment, spend) for segment in segments for spend in segments[segment]
        )
    )
    purchases = make_source_df(
        spark,
        "purchases",
        [purchase(user, user, amount=spend) for user, (_, spend) in buyers] * 2,
    )
    tables = {
        "players": make_source_df(
            spark, "players", [(user, segment, 0) for user, (segment, _) in buyers]
        ),
        "segments": make_source_df(
            spark, "segments", [(segment, None) for segment in segments]
        ),
    }
    rows = collect_sorted_rows(
        sampling.bootstrap_spend_intervals(purchases=purchases, **tables)
    )
    assert rows == collect_sorted_rows(
        sampling.bootstrap_spend_intervals(purchases=purchases.repartition(3), **tables)
    )
    assert rows.pop() == (4, 1, 70, 70, 70)
    assert len(rows) == 3
    for segment, count, mean, low, high in rows:
        values = segments[segment]
        assert (count, mean) == (len(values), pytest.approx(np.mean(values)))
        means = pd.Series(
            np.random.default_rng(0).choice(values, (4000, count)).mean(axis=1)
        )
        assert means.quantile(0.005) <= low <= means.quantile(0.06)
        assert means.quantile(0.94) <= high <= means.quantile(0.995)


@pytest.mark.parametrize(
    "job", [queries.approx_heavy_hitters, queries.segment_spend_intervals]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
