"""Verify that histogram refinement matches sort-based percentiles while shuffling few values."""

import math
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from marketlens.operators import distributions as dist
from marketlens.operators import joins, selection
from marketlens.operators.selection import around_percentiles, select_percentile_counts
from tests.support import run_and_sum_metric, collect_sorted_rows

PERCENTS = (0, 1, 7, 50, 99, 100)
FRACTIONS = [percent / 100 for percent in PERCENTS]


def group_percentile_candidates(spark, groups, data_type):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, f"group string, x {data_type}")
    return around_percentiles(df, ["group"], ["x"], FRACTIONS).groupBy("group")


def make_percentile_array(percentile_fn):
    return array(*(percentile_fn("x", fraction) for fraction in FRACTIONS))


def reference_percentiles(values):
    return [
        sorted(values)[max(-(-percent * len(values) // 100), 1) - 1]
        for percent in PERCENTS
    ]


@pytest.fixture(params=[False, True], ids=["shipped limits", "refined and salted"])
def limits(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(selection, "MAX_SORTED_VALUES", 3)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 30)


@pytest.mark.usefixtures("limits")
def test_percentiles_match_reference_across_distributions(spark):
    rng = Random(0)
    groups = {
        "one": [2.5],
        "few": [1.0, 2.0],
        "even": [float(n) for n in range(2000)],
        "tied": [*map(float, range(1, 1001)), *[0.0, -0.0] * 500],
        "narrow": [1e9 + rng.random() for _ in range(900)] + [1.001e9],
        "vast": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(501)
        ],
        None: [rng.gauss(0, 9) for _ in range(100)],
    }
    candidates = group_percentile_candidates(spark, {**groups, "unknown": []}, "double")
    stats_df = candidates.agg(
        count("*"),
        F.max("total"),
        make_percentile_array(dist.discrete),
        make_percentile_array(dist.interpolated),
    )
    actual = {name: stats for name, *stats in stats_df.collect()}
    assert actual.pop("unknown") == [1, 0, [None] * 6, [None] * 6]
    assert actual.keys() == groups.keys()
    for name, (candidate_count, total, discrete, interpolated) in actual.items():
        assert candidate_count <= 2 * len(FRACTIONS)
        assert total == len(groups[name])
        assert discrete == reference_percentiles(groups[name])
        assert interpolated == pytest.approx(
            np.percentile(groups[name], PERCENTS), rel=1e-9
        )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [sign * (2**63 - 1 - n * n) for n in range(60) for sign in (1, -1)]),
        ("decimal(18,2)", [10**16 - Decimal(n) / 100 for n in range(1, 90)]),
        ("double", [-math.inf, -5e-324, 5e-324, 1.0, 1.7e308, math.inf, math.inf]),
    ],
)
def test_percentiles_are_exact_beyond_double_precision_and_range(
    spark, monkeypatch, kind, values
):
    monkeypatch.setattr(selection, "MAX_SORTED_VALUES", 1)
    result_df = group_percentile_candidates(spark, {"all": values}, kind).agg(
        make_percentile_array(dist.discrete)
    )
    assert collect_sorted_rows(result_df) == [("all", reference_percentiles(values))]


def test_percentiles_are_weighted_by_occurrences(spark):
    rows = [
        ("x", 1, 10**12),
        ("x", 5, 1),
        ("x", 9, 10**12 - 3),
        ("x", 9, 3),
        ("x", None, 0),
    ]
    counts_df = spark.createDataFrame(
        rows, "measure string, value int, occurrences bigint"
    )
    assert collect_sorted_rows(
        select_percentile_counts(counts_df, [], [0.5]), "value", "at_most"
    ) == [(5, 10**12 + 1)]


def test_only_median_bucket_is_shuffled(spark):
    df = spark.range(200_000).select(
        (col("id") % 2).alias("group"), col("id").alias("x")
    )
    candidates_df = around_percentiles(df, ["group"], ["x"], [0.5])
    medians_df = candidates_df.groupBy("group").agg(dist.discrete("x", 0.5))
    assert run_and_sum_metric(medians_df, "shuffleRecordsWritten") < 3000
    assert collect_sorted_rows(medians_df) == [(0, 99_998), (1, 99_999)]
