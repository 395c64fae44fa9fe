"""Test that the sorted sweep finds the same triplets as brute-force ranking for each anchor."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.llm.queries import hard_negatives
from marketlens.llm.search.negatives import HardNegativeMiner, mine_hard_negatives
from marketlens.llm.search.windows import AnchorBlock, ScoreWindows
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, label int, vector array<bigint>"


def brute_force_triplets(
    anchors, rows, n_positives=5, n_negatives=3, low_percent=50, high_percent=95
):
    triplets = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (score, vec_id)
            for score, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (score, vec_id) for score, vec_id, label in scored if label != anchor_label
        ]
        for positive_score, positive_id in positives[:n_positives]:
            in_window = [
                (score, vec_id)
                for score, vec_id in negatives
                if low_percent * positive_score
                <= 100 * score
                <= high_percent * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (score, vec_id) in enumerate(in_window[:n_negatives], 1)
            ]
    return sorted(triplets)


def test_job_matches_brute_force_on_sample_embeddings(spark, medium_dir):
    rows = [
        (row["vec_id"], row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    ]
    expected = brute_force_triplets([row for row in rows if row[0] % 50 == 0], rows)
    assert expected
    assert collect_sorted_rows(hard_negatives(spark, medium_dir)) == expected


@pytest.mark.parametrize("rule", [(5, 3, 50, 95), (2, 6, 0, 100)])
def test_triplets_are_exact_across_blocks_with_ties_and_edge_cases(spark, rule):
    rng = np.random.default_rng(1)
    edge_case_vectors = [
        [],
        [0, 0, 0],
        [5],
        [1, 1, 1, 9],
        [2**30 + 1, 3, 0],
        [2**30 + 3, -1, 0],
        [2**30 - 9**8],
    ]
    vectors = [
        *edge_case_vectors,
        *rng.integers(-6, 7, (7000, 3)).tolist(),
        *[[4, 4, 4]] * 3000,
    ]
    rows = list(
        zip(range(-9, 10**5), rng.choice([0, 0, 0, 1, 2], 10_007).tolist(), vectors)
    )
    rows += [
        (2**63 - 1, 7, [1, 2, 3]),
        (-(2**63), 8, [6, 6, 5]),
        (10**6, 8, [-1, -1, -1]),
    ]
    anchors = [*rows[:150], *rows[-5:]]
    ignored_rows = [
        (-20, 0, None),
        (-21, 1, [9, None]),
        (-22, None, [9]),
        (None, 1, [9]),
        rows[9],
    ]
    actual = HardNegativeMiner(ScoreWindows(*rule), block_components=2500).run(
        table(spark, SCHEMA, anchors + ignored_rows),
        table(spark, SCHEMA, rows + ignored_rows),
    )
    assert collect_sorted_rows(actual) == brute_force_triplets(anchors, rows, *rule)


def test_window_bounds_are_inclusive_and_zero_score_window_includes_smaller_ids(spark):
    rows = [(50, "a", [1.0]), (7, "a", [100.0]), (8, "a", [0.0]), (9, "a", [-100.0])]
    other_label_values = [96.0, 95.0, 50.0, 49.0, 0.0, -60.0, math.nan, math.inf]
    rows += [(vec_id, "b", [x]) for vec_id, x in enumerate(other_label_values, -10)]
    embeddings = table(spark, "vec_id int, label string, embedding array<float>", rows)
    assert collect_sorted_rows(mine_hard_negatives(embeddings, scale=1)) == [
        (50, 7, 1, -9, 100, 95),
        (50, 7, 2, -8, 100, 50),
        (50, 8, 1, -6, 0, 0),
    ]


def test_empty_candidates_return_no_triplets(spark):
    anchors = table(spark, SCHEMA, [(1, 1, [1])])
    candidates = table(spark, SCHEMA, [])
    assert HardNegativeMiner().run(anchors, candidates).collect() == []


def test_keys_emitted_per_task_are_bounded_for_dense_windows():
    anchor = pa.record_batch({"vec_id": [0], "label": ["a"], "vector": [[1]]})
    candidates = {
        "vec_id": range(1, 9002),
        "label": ["a"] + ["b"] * 9000,
        "vector": [[9]] + [[7]] * 9000,
    }
    positives = pa.table({"anchor_id": [0], "vec_id": [1], "score": [9], "rank": [1]})
    batches = AnchorBlock(anchor, ScoreWindows()).pair_keys(
        [pa.record_batch(candidates)], positives
    )
    keys = sorted(pa.concat_batches(batches)["key"].to_pylist())
    assert len(keys) == 4
    assert list(ScoreWindows().sweep(keys)) == [
        (0, 1, rank, rank + 1, 9, 7) for rank in (1, 2, 3)
    ]


def test_rejects_window_above_positive_score():
    with pytest.raises(ValueError, match="window"):
        ScoreWindows(high_percent=101)
