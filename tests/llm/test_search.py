"""Test ball tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from marketlens.llm.queries import top_inner_products
from marketlens.llm.search.ball_tree import BallTree
from marketlens.llm.search.products import NO_SCORE
from marketlens.llm.search.top_k import InnerProductSearch, quantise
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    rows = []
    for query_id, query in sorted(queries):
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return rows


def test_search_is_exact_across_shards_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    edge_cases = [
        [],
        [0, 0, 0, 0],
        [5],
        [1, 1, 1, 1, 9],
        [2**30 + 1, 3, 0, 0],
        [2**30 + 3, -1, 0, 0],
    ]
    vectors = list(
        enumerate(
            [*edge_cases, *rng.integers(-3, 4, (400, 4)).tolist(), *[[3] * 4] * 200]
        )
    )
    queries = [*vectors[:30], vectors[-1]]
    ignored_rows = [
        (900, None),
        (901, [1, None, 1, 1]),
        (None, [9] * 4),
        vectors[7],
        vectors[7],
    ]
    result_df = InnerProductSearch(shard_components=200, leaf_rows=4).run(
        table(spark, SCHEMA, queries + ignored_rows),
        table(spark, SCHEMA, vectors + ignored_rows),
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 10)


def test_top_inner_products_job_matches_brute_force(spark, medium_dir):
    vectors = [
        (
            row["vec_id"],
            [math.floor(1024 * component) for component in row["embedding"]],
        )
        for row in pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    ]
    queries = [(vec_id, vector) for vec_id, vector in vectors if vec_id % 100 == 0]
    assert collect_sorted_rows(
        top_inner_products(spark, medium_dir)
    ) == brute_force_top_k(queries, vectors, 10)


def test_small_query_set_searches_many_shards_in_few_waves(spark, monkeypatch):
    original_search_wave = InnerProductSearch._search_wave
    wave_sizes = []

    def spy_search_wave(*args):
        wave_sizes.append(len(args[-1]))
        return original_search_wave(*args)

    monkeypatch.setattr(InnerProductSearch, "_search_wave", spy_search_wave)
    vectors = list(
        enumerate(np.random.default_rng(3).integers(-9, 9, (200, 2)).tolist())
    )
    search = InnerProductSearch(shard_components=8)
    result_df = search.run(
        table(spark, SCHEMA, vectors[:2]), table(spark, SCHEMA, vectors)
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors[:2], vectors, 10)
    assert wave_sizes == [1, 16, 33]


def test_returns_all_vectors_when_fewer_than_k_and_saturates_on_overflow(spark):
    vectors_df = table(spark, SCHEMA, [(1, [2**40]), (2, [-(2**40)]), (3, [2])])
    result_df = InnerProductSearch(skip_own_id=False).run(
        vectors_df.filter("vec_id = 1"), vectors_df
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 3, 2**41),
        (1, 3, 2, 1 - 2**63),
    ]


def test_bounds_and_shared_score_thresholds_prune_most_pairs():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-999, 999, (32, 8)).repeat(128, 0) + rng.integers(
        -9, 9, (4096, 8)
    )
    tree = BallTree(np.arange(4096), vectors, leaf_rows=16)
    queries = vectors[::100]
    scores, _ = tree.search(queries, None, np.full(len(queries), NO_SCORE), 5)
    assert (scores == -np.sort(-queries @ vectors.T)[:, :5]).all()
    pairs_without_thresholds = tree.scored_pairs
    assert pairs_without_thresholds < len(queries) * len(vectors) / 3
    assert (tree.search(queries, None, scores[:, -1], 5)[0] == scores).all()
    assert tree.scored_pairs - pairs_without_thresholds < pairs_without_thresholds


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings_df = table(spark, "vec_id int, embedding array<float>", enumerate(rows))
    actual = collect_sorted_rows(
        embeddings_df.select("vec_id", quantise(col("embedding")))
    )
    assert [vector for _, vector in actual] == [[512, -1], None, None, None, None, []]
