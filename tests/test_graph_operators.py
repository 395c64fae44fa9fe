"""Brute-force checks of connected components, PageRank, set overlaps and nearest neighbours."""

from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from marketlens.operators import joins
from marketlens.operators.graphs import connected_components, page_rank
from marketlens.operators.neighbours import NeighbourSearch
from marketlens.operators.overlaps import compute_set_overlaps
from tests.support import collect_sorted_rows

WEIGHTED_EDGES = [
    (0, 1, 3),
    (0, 2, 1),
    (1, 2, 1),
    (1, 0, 1),
    (2, 0, 2),
    (2, 1, 1),
    (2, 3, 1),
]


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names=columns))


def test_connected_components_of_chain_star_and_pairs_across_shards(spark):
    chain = Random(0).sample(range(100_000), 100_000)
    star = range(-1100, -1000)
    pairs = range(200_000, 200_100, 2)
    edges = [("chain", *edge) for edge in zip(chain, chain[1:])]
    edges += [("star", star[-1], leaf) for leaf in star]
    edges += [(f"pairs {node % 7}", node + 1, node) for node in pairs] * 2
    expected = [(node, star[0]) for node in star] + [
        (node, 0) for node in sorted(chain)
    ]
    expected += [(node + offset, node) for node in pairs for offset in (0, 1)]
    actual = collect_sorted_rows(
        connected_components(table(spark, edges, "block", "source", "target"))
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("edges", "broadcast_rows"),
    [(WEIGHTED_EDGES, 100), (WEIGHTED_EDGES, 0), ([], 100)],
    ids=["dead end and isolated node", "too many nodes to broadcast", "no edges"],
)
def test_page_rank_matches_linear_system_solution(
    spark, monkeypatch, edges, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    num_nodes = 5
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores = collect_sorted_rows(
        page_rank(spark.range(num_nodes).toDF("node"), edges_df), "node", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("block_size", [1024, 7])
def test_overlaps_match_intersections(spark, block_size):
    rng = Random(0)
    sets = {
        f"set {n:02d}": {0, *rng.sample(range(60), rng.randrange(30))}
        for n in range(30)
    }
    memberships = [
        (name, member) for name, members in sets.items() for member in members
    ] * 2
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= 3
    ]
    actual = compute_set_overlaps(
        table(spark, memberships, "name", "user"), "name", "user", 3, block_size
    )
    assert (
        collect_sorted_rows(actual, "set_a", "set_b", "size_a", "size_b", "shared")
        == expected
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_neighbour_search_matches_brute_force(spark, seed):
    rng = Random(seed)

    def make_point(point_id):
        value = rng.choice([5.0, 5.004, 4.996, rng.uniform(0, 10), rng.uniform(0, 1e4)])
        group = rng.choice(["large"] * 30 + [f"small {rng.randrange(20)}"])
        return point_id, group, value, date(2020, 1, 1) + timedelta(rng.randrange(60))

    candidates = [make_point(n) for n in range(6000)]
    query_points = [make_point(n) for n in range(150)]
    expected = {}
    for _, group, value, day in query_points:
        ranked = sorted(
            (round(abs(value - other_value), 2), (day - other_day).days, point_id)
            for point_id, other_group, other_value, other_day in candidates
            if other_group == group and 0 <= (day - other_day).days <= 10
        )
        if ranked:
            expected[group, value, day] = [point_id for *_, point_id in ranked[:3]]

    columns = "id", "group", "x", "day"
    search = NeighbourSearch(["group"], "x", "day", "id", 3, lookback_days=10, digits=2)
    actual = search.run(
        table(spark, query_points, *columns), table(spark, candidates, *columns)
    )
    rows = actual.select("group", "x", "day", col("neighbours.candidate.id")).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row[3] for row in rows} == expected
