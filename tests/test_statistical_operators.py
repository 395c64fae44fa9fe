"""Test percentiles, modes, outlier removal and lookup joins against Python reference results."""

import statistics
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, spark_partition_id, when

from marketlens.listings.queries import city_price_clipping
from marketlens.operators import clipping
from marketlens.operators import distributions as dist
from marketlens.operators.clipping import sigma_clip, build_sorted_runs
from marketlens.operators.joins import lookup_join
from marketlens.operators.outliers import PercentileBound, trim_outliers
from tests.support import run_sql, settings, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_data_paths")


def grouped(spark, groups):
    rows = [
        {"group": name, "x": value}
        for name, values in groups.items()
        for value in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_percentiles_and_moments_match_reference(spark):
    rng = Random(0)
    groups = {
        size: [rng.gauss(0, 9) for _ in range(size)]
        for size in (1, 2, 3, 100, 101, 1500)
    }
    groups[0] = [float(rng.randrange(4)) for _ in range(700)]
    percents = (0, 1, 7, 50, 99, 100)
    groups_with_nulls = {name: [*values, None] for name, values in groups.items()}
    stats_rows = (
        dist.compute_distribution(grouped(spark, groups_with_nulls), ["group"], ["x"])
        .groupBy("group")
        .agg(
            F.array(*(dist.discrete("x", percent / 100) for percent in percents)),
            F.array(*(dist.interpolated("x", percent / 100) for percent in percents)),
            dist.measured("x"),
            dist.deviation("x"),
        )
        .collect()
    )
    assert len(stats_rows) == len(groups)
    for name, discrete, interpolated, count, stddev in stats_rows:
        values = sorted(groups[name])
        assert count == len(values)
        assert discrete == [
            values[max((percent * count + 99) // 100, 1) - 1] for percent in percents
        ]
        assert interpolated == pytest.approx(np.percentile(values, percents))
        assert stddev == (
            pytest.approx(statistics.stdev(values)) if count > 1 else None
        )


def test_percentile_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="between 0 and 1"):
        dist.discrete("x", 99)


def test_modes_keep_ties_and_ignore_nulls(spark):
    df = grouped(spark, {"tied": [1, 1, 2, 2, 3, None, None, None], "unknown": [None]})
    modes_df = dist.filter_modes(dist.value_counts(df, ["group"], ["x"]), ["group"])
    expected = [("tied", 1, 2), ("tied", 2, 2), ("unknown", None, 0)]
    assert collect_sorted_rows(modes_df, "group", "value", "occurrences") == expected


def test_trimming_bounds_are_exclusive(spark):
    df = grouped(spark, {"all": [*range(1, 101), None]})
    bounds = [
        PercentileBound("x", 0.99, keep_null=False),
        PercentileBound("x", 0.01, upper=False),
    ]
    assert collect_sorted_rows(trim_outliers(df, bounds), "x") == [
        (x,) for x in range(2, 99)
    ]


def test_trimming_constant_column_leaves_only_nulls(spark):
    df = grouped(spark, {"all": [2, 2, 2, None]})
    assert collect_sorted_rows(
        trim_outliers(df, [PercentileBound("x", 0.99)]), "x"
    ) == [(None,)]


def reference_clip_stats(values):
    initial_count, iterations = len(values), 0
    while len(set(values)) > 1:
        mean, max_deviation = statistics.fmean(values), 3 * statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        if inliers == values:
            break
        values, iterations = inliers, iterations + 1
    return (
        initial_count,
        len(values),
        iterations,
        min(values),
        max(values),
        statistics.fmean(values),
    )


def test_sorted_runs_respect_size_limit_with_ties(spark, monkeypatch):
    monkeypatch.setattr(clipping, "MAX_RUN_VALUES", 5)
    values = [1.0] * 200 + [float(n) for n in range(200)]
    runs_df = build_sorted_runs(
        grouped(spark, {"hot": values}).withColumnRenamed("x", "value"), "group"
    )
    arrays = [
        sorted(array)
        for *_, array in collect_sorted_rows(runs_df, "_slice", "_run", "values")
    ]
    assert max(map(len, arrays)) == 5
    assert [value for array in sorted(arrays) for value in array] == sorted(values)


@pytest.mark.parametrize("run_values", [clipping.MAX_RUN_VALUES, 7])
def test_iterative_sigma_clipping_matches_reference(spark, monkeypatch, run_values):
    monkeypatch.setattr(clipping, "MAX_RUN_VALUES", run_values)
    rng = Random(0)
    groups = {
        "single": [5.0],
        "constant": [0.1] * 30,
        "constant once clipped": [0.1] * 30 + [9.0],
        "one at a time": [1.0, 2.0] * 10 + [30.0**power for power in range(1, 7)],
        "both tails": [rng.gauss(0, 1) / rng.uniform(0.01, 1) for _ in range(900)],
    }
    result_df = sigma_clip(grouped(spark, groups), "group", "x", 3)
    rows = collect_sorted_rows(
        result_df, "group", "initial", "kept", "rounds", "low", "high", "mean"
    )
    assert {row[0]: row[1:] for row in rows} == {
        name: pytest.approx(reference_clip_stats(values))
        for name, values in groups.items()
    }


@pytest.mark.parametrize(
    "data_dir", ["small_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_city_price_clipping_matches_reference(spark, data_dir):
    cities = run_sql(
        data_dir,
        """SELECT city_id, list(price / area) AS prices FROM listings JOIN units USING (listing_id)
           WHERE price > 0 AND area > 0 AND city_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    actual = collect_sorted_rows(city_price_clipping(spark, data_dir))
    assert [(row[0], row[1:]) for row in actual] == [
        (city["city_id"], pytest.approx(reference_clip_stats(city["prices"])))
        for city in cities
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_skewed_keys_without_losing_rows(spark, how):
    remainder = col("id") % 3
    join_key = when(remainder == 0, 7).when(remainder == 1, col("id")).alias("key")
    skewed_df = spark.range(30_000).select("id", join_key)
    lookup_df = spark.range(-1, 20_000).select(
        nullif("id", lit(-1)).cast("int").alias("key")
    )
    lookup_df = lookup_df.withColumn("label", coalesce(col("key") * 2, lit(-1)))
    has_match = col("key").isNull() | (col("key") < 20_000)
    expected_df = skewed_df.withColumn(
        "label", when(has_match, coalesce(col("key") * 2, lit(-1)))
    )

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            expected_df if how == "left" else expected_df.filter(has_match)
        )
        key_partitions_df = joined_df.select("key", spark_partition_id()).distinct()
        for hot_key in (7, None):
            assert key_partitions_df.filter(col("key").eqNullSafe(hot_key)).count() >= 4
