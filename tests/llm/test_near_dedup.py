"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from marketlens.llm import queries
from marketlens.llm.dedup import near
from marketlens.llm.dedup.components import find_connected_components
from marketlens.llm.dedup.near import drop_near_duplicates, find_near_duplicate_groups
from marketlens.llm.dedup.sketches import SimilarityConfig
from marketlens.session import get_shuffle_partitions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
    table,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text and text.translate(ASCII_LOWER))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    shingle_ids = {
        shingle: i for i, shingle in enumerate(set().union(*shingles.values()))
    }
    bitsets = {
        doc_id: sum(1 << shingle_ids[shingle] for shingle in shingles[doc_id])
        for doc_id in texts
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        n_shared = (bitsets[left] & bitsets[right]).bit_count()
        if shingles[left] and 100 * n_shared >= 80 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            low, high = sorted([group_ids[left], group_ids[right]])
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_random_text(rng, 1)
    return " ".join(words)


def test_near_duplicates_job_matches_brute_force(spark, small_dir):
    result_df = queries.near_duplicates(spark, small_dir)
    expected = brute_force_duplicate_groups(load_sample_texts(small_dir), 4)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert not all(kept for *_, kept in expected)


def test_groups_match_brute_force_with_skewed_buckets_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = generate_random_text(rng, 120)
    long_text = generate_random_text(rng, 30_000)
    chain_words = generate_random_text(rng, 500).split()
    threshold_words = generate_random_text(rng, 13).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text.upper()] * 40,
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)),
        *(f"{base_text} {generate_random_text(rng, 60)}" for _ in range(20)),
        long_text,
        apply_random_edits(rng, long_text, 100),
        " ".join(threshold_words),
        "\n".join(threshold_words[:11]),
        " ".join(threshold_words[3:]),
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    input_df = documents(spark, texts_by_id.items())
    result_df = find_near_duplicate_groups(
        input_df, SimilarityConfig(4), block_documents=16
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(
        texts_by_id, 4
    )


def test_templated_pages_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    template = generate_random_text(rng, 103)
    # The template has 100 shingles, so two pages match if they add at most 25 words in total.
    pages = [f"{template} {generate_random_text(rng, 10 + i % 30)}" for i in range(300)]
    texts = dict(enumerate([*pages, *(f"{page} twin" for page in pages[::2])]))
    original_tiles = near._tiles
    other_block_counts = []

    def spy_tiles(members, mixed_buckets, candidates):
        other_block_counts.extend(row.other_blocks for row in mixed_buckets.collect())
        return original_tiles(members, mixed_buckets, candidates)

    monkeypatch.setattr(near, "_tiles", spy_tiles)
    result_df = find_near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(4), block_documents=8
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(texts, 4)
    assert max(other_block_counts, default=0) <= 2


def test_form_letters_are_grouped_with_bounded_text_shuffle(spark, monkeypatch):
    rng = random.Random(6)
    fields = [
        (
            generate_random_text(rng, 26),
            [generate_random_text(rng, 1) for _ in range(30)],
        )
        for _ in range(12)
    ]
    letters = (
        " ".join(f"{text} {rng.choice(values)}" for text, values in fields)
        for _ in count()
    )
    texts = dict(zip(range(1500), letters))
    original_with_texts = near._with_texts
    group_sizes = []

    def spy_with_texts(groups, candidates):
        group_sizes.extend(len(group.doc_ids) for group in groups.collect())
        return original_with_texts(groups, candidates)

    monkeypatch.setattr(near, "_with_texts", spy_with_texts)
    result_df = find_near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(4)
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(texts, 4)
    assert sum(group_sizes) < 4 * len(texts)


def test_candidate_groups_are_balanced_across_partitions_by_text_size(spark):
    groups_df = spark.range(300).selectExpr(
        "sequence(50 * id, 50 * id + id % 50) AS doc_ids", "1 + id % 50 AS n_shingles"
    )
    texts_df = spark.range(15_000).selectExpr("id AS doc_id", "'x' AS text")
    partitioned_df = near._with_texts(groups_df, texts_df)
    assert "hashpartitioning(partition" not in get_physical_plan(partitioned_df)
    totals_df = (
        partitioned_df.selectExpr("spark_partition_id() AS task", "n_bytes")
        .groupBy("task")
        .sum()
    )
    partition_sizes = [size for *_, size in totals_df.collect()]
    assert len(partition_sizes) == get_shuffle_partitions(spark)
    assert max(partition_sizes) - min(partition_sizes) < 100


def test_skewed_pivot_is_spread_evenly_with_its_text_once_per_partition(spark):
    pairs_df = spark.range(1, 4001).selectExpr("id AS doc_id", "9999L AS pivot")
    texts_df = spark.range(10_000).selectExpr("id AS doc_id", "string(id) AS text")
    partitioned_df = near._colocate_with_pivots(pairs_df, texts_df).selectExpr(
        "spark_partition_id() AS task", "text"
    )
    partitions = [
        [row.text for row in rows]
        for _, rows in groupby(partitioned_df.collect(), itemgetter("task"))
    ]
    assert len(partitions) == get_shuffle_partitions(spark)
    assert all(
        partition[0] == "9999" and partition.count("9999") == 1
        for partition in partitions
    )
    assert sum(map(len, partitions)) == 4000 + len(partitions)
    assert max(map(len, partitions)) < 1.25 * 4000 / len(partitions)


def test_pivot_carries_over_between_batches():
    batches = [
        {"doc_id": [1, 2], "pivot": [1, 1], "text": ["a b c d e", "a b c d"]},
        {
            "doc_id": [3, 4, 9],
            "pivot": [1, 1, 9],
            "text": ["b c d e", "a b c d f", "x y"],
        },
        {"doc_id": [5, 6], "pivot": [9, 9], "text": ["a b c d e", "Y X"]},
    ]
    edges = SimilarityConfig(shingle_words=1).confirm_with_pivots(
        map(pa.record_batch, batches)
    )
    assert pa.Table.from_batches(edges).to_pydict() == {
        "node": [2, 3, 6],
        "parent": [1, 1, 9],
    }


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_random_text(random.Random(2), 50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (None, "no id"),
    ]
    input_df = documents(spark, [*rows, (5, "a"), (5, "b")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (3, None),
        (4, None),
        (5, "b"),
    ]


def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    rng = random.Random(3)
    similarity = SimilarityConfig(shingle_words=1)

    def sample_hamming_distance(n_shared):
        words = [str(rng.random()) for _ in range(200)]
        texts = [" ".join(words), " ".join(words[:n_shared])]
        [batch] = similarity.signatures(
            [pa.record_batch({"doc_id": [1, 2], "text": texts})]
        )
        left, right = np.array(batch["sketch"].to_pylist()).view(np.uint64)
        return np.bitwise_count(left ^ right).sum()

    assert sample_hamming_distance(200) == 0
    assert (
        max(sample_hamming_distance(160) for _ in range(300)) <= similarity.max_odd_bits
    )
    assert (
        min(sample_hamming_distance(80) for _ in range(300)) > similarity.max_odd_bits
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(200, 260)),
        (500, 500),
    ]
    result_df = find_connected_components(
        table(spark, "node bigint, parent bigint", edges)
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 999]
    ]
    assert collect_sorted_rows(result_df, "node", "parent") == expected
