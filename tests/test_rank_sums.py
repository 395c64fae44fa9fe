"""Verify the rank-sum test against a brute-force pairwise comparison."""

import math
from collections import Counter
from random import Random

import pytest

from marketlens.operators.rank_sums import rank_sum_test
from marketlens.purchases.payers import payer_difference_test
from tests.support import make_source_df, purchase, collect_sorted_rows


def brute_force_rank_sum(sample_a, sample_b):
    num_pairs = len(sample_a) * len(sample_b)
    total_size = len(sample_a) + len(sample_b)
    u_statistic = sum((a > b) + (a == b) / 2 for a in sample_a for b in sample_b)
    tie_term = sum(count**3 - count for count in Counter(sample_a + sample_b).values())
    variance = (
        num_pairs * (total_size + 1 - tie_term / (total_size * (total_size - 1))) / 12
    )
    return (
        len(sample_a),
        len(sample_b),
        u_statistic / num_pairs,
        (u_statistic - num_pairs / 2) / math.sqrt(variance),
    )


@pytest.mark.usefixtures("large_data_paths")
def test_sliced_groups_with_ties_match_brute_force(spark):
    rng = Random(0)
    samples = {
        "many values": [[rng.randrange(n, 900) for _ in range(600)] for n in (90, 0)],
        "few values": [[rng.randrange(3) for _ in range(size)] for size in (70, 400)],
    }
    rows = [
        (key, x, not n)
        for key, pair in samples.items()
        for n in (0, 1)
        for x in pair[n]
    ]
    rows += [("all equal", 5, True), ("all equal", 5, False), ("one side", 1, True)]
    df = spark.createDataFrame(rows, "group string, x int, is_first boolean")
    actual = {
        key: stats
        for key, *stats in rank_sum_test(df, ["group"], "x", "is_first").collect()
    }
    assert actual.pop("all equal") == [1, 1, 0.5, None]
    assert actual.pop("one side") == [1, 0, None, None]
    assert actual == {
        key: pytest.approx(brute_force_rank_sum(*pair)) for key, pair in samples.items()
    }


def test_payer_difference_is_robust_to_spend_outlier(spark):
    players = [(1, 7, 1), (2, 7, 1), (3, 7, 0), (4, None, 0), (5, 7, None), (6, 7, 0)]
    user_amounts = [
        (1, "1000000"),
        (2, "1"),
        (3, "5"),
        (4, "5"),
        (5, "9"),
        (6, "0"),
        (4, "5"),
    ]
    purchases = [
        purchase(txn_id, user_id, amount=amount)
        for txn_id, (user_id, amount) in enumerate(user_amounts)
    ]
    tables = make_source_df(spark, "players", players), make_source_df(
        spark, "purchases", purchases + purchases[:1]
    )
    assert [row[:5] for row in collect_sorted_rows(payer_difference_test(*tables))] == [
        (None, "purchases", 2, 2, 0.25),
        (None, "spend", 2, 2, 0.5),
        (7, "purchases", 2, 1, 0.5),
        (7, "spend", 2, 1, 0.5),
    ]
