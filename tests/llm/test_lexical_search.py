"""Test that FP-tree search produces the same rankings as brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlens.llm.queries import benchmark_matches
from marketlens.llm.search.bm25 import Bm25Params
from marketlens.llm.search.fp_tree import DocumentTree, TopKRanking, TermVectors
from marketlens.llm.search.lexical import LexicalSearch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_sample_texts, table
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
TERM_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force_bm25(items, texts, k=20, k1_tenths=12, b_percent=25):
    def tokenize(text):
        return TERM_PATTERN.findall((text or "").encode().lower())

    term_freqs_by_doc = {
        doc_id: Counter(tokenize(text)) for doc_id, text in texts if tokenize(text)
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )
    n_docs = len(term_freqs_by_doc)
    total_length = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    idf_ratios = {
        term: (2 * n_docs + 2) / (2 * doc_freq + 1)
        for term, doc_freq in doc_freqs.items()
    }
    idf_weights = {
        term: math.floor(1000 * math.log(ratio)) for term, ratio in idf_ratios.items()
    }

    def score_document(query_terms, term_freqs):
        length_norm = (
            100 - b_percent + b_percent * term_freqs.total() * n_docs // total_length
        )
        matches = (
            (idf_weights[term], term_freqs[term])
            for term in query_terms
            if term in term_freqs
        )
        return sum(
            idf * (10**9 * tf // (1000 * tf + k1_tenths * length_norm))
            for idf, tf in matches
        )

    rows = []
    for item_id, query_terms in sorted(
        (item_id, tokenize(text)) for item_id, text in items
    ):
        top_k = sorted(
            (-score_document(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score < 0
        ]
    return rows


def generate_skewed_text(rng, n_words):
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n_words))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [generate_skewed_text(rng, rng.randint(1, 60)) for _ in range(600)]
    shared_prefix_texts = [
        " ".join(f"n{n}" for n in range(size)) for size in range(1, 1200, 9)
    ]
    long_text = generate_skewed_text(rng, 700_000)
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                *shared_prefix_texts,
                long_text,
                *[texts[0]] * 400,
            ],
            -5,
        )
    )


def test_job_matches_brute_force_on_sample_documents(spark, medium_dir):
    items = zip(*pq.read_table(f"{medium_dir}/benchmark.parquet").to_pydict().values())
    expected = brute_force_bm25(items, load_sample_texts(medium_dir).items())
    assert collect_sorted_rows(benchmark_matches(spark, medium_dir)) == expected


def test_ranks_are_exact_across_trees_and_blocks_with_ties_and_edge_cases(
    spark, corpus
):
    items = [
        *corpus[:30],
        (90, "W1 w1,w1 n7 unheard"),
        (91, "unheard"),
        (92, corpus[700][1]),
    ]
    ignored_rows = [(None, "w1 w2"), corpus[12], corpus[12], (corpus[13][0], "")]
    search = LexicalSearch(k=7, block_bytes=3000, shard_terms=500)
    actual = search.run(
        table(spark, ITEMS_SCHEMA, items + ignored_rows),
        documents(spark, corpus + ignored_rows),
    )
    assert collect_sorted_rows(actual) == brute_force_bm25(items, corpus, k=7)


def test_supports_custom_bm25_params_and_returns_all_matches_when_fewer_than_k(spark):
    texts = [(1, "a b"), (2, "A-a_a c"), (3, "c"), (4, "…é É")]
    items = [(1, "a"), (2, "é …é")]
    search = LexicalSearch(formula=Bm25Params(k1_tenths=20, b_percent=75))
    actual = collect_sorted_rows(
        search.run(table(spark, ITEMS_SCHEMA, items), documents(spark, texts))
    )
    assert actual == brute_force_bm25(items, texts, k1_tenths=20, b_percent=75)
    assert [row[:3] for row in actual] == [(1, 1, 2), (1, 2, 1), (2, 1, 4)]


@pytest.mark.parametrize(
    ("items", "texts"),
    [(["a"], []), (["a"], [None, "!"]), ([None, ""], ["a"]), (["a"], ["a"] * 600)],
    ids=["no documents", "no terms in them", "no terms in the items", "a weight of 0"],
)
def test_returns_no_matches_without_positive_score(spark, items, texts):
    inputs = table(spark, ITEMS_SCHEMA, enumerate(items)), documents(
        spark, enumerate(texts)
    )
    assert LexicalSearch().run(*inputs).collect() == []


def test_upper_bounds_and_score_thresholds_prune_most_documents():
    rng = np.random.default_rng(2)
    doc_term_matrix = rng.poisson(8 / np.arange(1, 301), (3000, 300))
    doc_ids, term_ids = doc_term_matrix.nonzero()
    term_freqs = TermVectors(
        np.bincount(doc_ids), term_ids, doc_term_matrix[doc_ids, term_ids]
    )
    length_norms = 75 + doc_term_matrix.sum(axis=1) // 2
    query_terms = rng.integers(0, 300, (10, 6))
    query_weights = TermVectors(
        np.full(10, 6), query_terms.ravel(), query_terms.ravel() + 1
    )
    scores = (
        Bm25Params().saturation(doc_term_matrix, length_norms[:, None])[:, query_terms]
        * (query_terms + 1)
    ).sum(axis=2)
    top_scores = np.sort(scores, axis=0)[-5:]

    def count_scored_pairs(min_scores):
        tree = DocumentTree(np.arange(3000), length_norms, term_freqs, 300)
        ranking = TopKRanking(5, min_scores, np.full(10, 3000))
        tree.search(query_weights, Bm25Params().saturation, ranking)
        actual = sorted((item, score) for item, _, score in ranking.entries())
        assert [score for _, score in actual] == top_scores.T.ravel().tolist()
        return tree.scored_pairs

    assert (
        count_scored_pairs(top_scores[0])
        < count_scored_pairs(np.ones(10, np.int64))
        < scores.size / 3
    )
