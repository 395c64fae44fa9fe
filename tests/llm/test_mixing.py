"""Test that targets follow capped water-filling and that sampling meets them deterministically."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm.mixing import (
    MixtureConfig,
    mix_documents,
    compute_mixture,
    with_targets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "B", "a", "é", None], [30, 1, 8, 6, 5], k=900)
    base_rows = [
        (doc_id, "w\t" * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        *[base_rows[0]] * 2,
        (None, "no id", "a"),
        (901, None, "a"),
        (902, "", "wordless"),
    ]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(0.03, [15, 10, 5, 0]), (0.45, [20, 200, 230, 0]), (5, [20, 200, 1680, 0])],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget, targets):
    source_rows = [("a", 10, 3.0), ("b", 100, 2.0), ("c", 840, 1.0), ("d", 50, 0.0)]
    sources = table(
        spark, "source string, source_size bigint, weight double", source_rows
    )
    actual = collect_sorted_rows(
        with_targets(sources, budget, max_epochs=2), "source", "target"
    )
    assert [target for _, target in actual] == pytest.approx(targets)


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, rows, capsys
):
    mixture = compute_mixture(table(spark, SCHEMA, rows))
    actual = mixture.collect()
    assert len(actual) == len(rows)
    targets = {row.source: row.target for row in actual}
    sizes = {row.source: row.source_size for row in actual}
    # In code point order, sources B, a, hot, wordless, é and null get weights 3, 1, 2, 3, 1 and 2.
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(
        targets[source] == 2 * sizes[source] for source in ("B", "wordless", "é", None)
    )
    assert targets["a"] == pytest.approx(min(targets["hot"] / 2, 2 * sizes["a"]))
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 2
        )
    assert collect_sorted_rows(
        compute_mixture(table(spark, SCHEMA, rows[::-1]).repartition(7))
    ) == collect_sorted_rows(mixture)
    mixture.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_mixed_rows_match_sampled_copy_counts_with_custom_weights(spark, rows):
    weights = spark.createDataFrame(
        [("hot", 1), (None, 3)], "source string, weight int"
    )
    documents = table(spark, SCHEMA, rows[1:900])
    config = MixtureConfig(weights, budget=0.2, seed=7)
    mixed = mix_documents(documents, config)
    assert mixed.columns == documents.columns
    sampled_rows = compute_mixture(documents, config).where("copies > 0").collect()
    copy_counts = Counter(row.doc_id for row in mixed.collect())
    assert copy_counts == {row.doc_id: row.copies for row in sampled_rows}
    assert {(row.source, row.copies) for row in sampled_rows} == {
        ("hot", 1),
        (None, 1),
        (None, 2),
    }


def reference_mixing_targets(sizes):
    """Compute the expected targets by water-filling, capping one source per iteration."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * level > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * level for source, weight in weights.items()
            }
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def test_sizes_and_targets_match_reference_for_edge_case_and_long_texts(spark, rows):
    rows = [
        *rows[:300],
        *((-i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS, 1)),
    ]
    rows.append((999, "word " * 700_000, "hot"))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    actual = compute_mixture(table(spark, SCHEMA, rows)).collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(split_words(doc_text)) for doc_id, doc_text, _ in rows
    }
    assert {row.source: row.target for row in actual} == pytest.approx(
        reference_mixing_targets(sizes)
    )


@pytest.mark.usefixtures("large_data_paths")
def test_meets_targets_with_duplicate_ids_null_ids_and_duplicate_rows(spark, capsys):
    def make_text(number):
        return f"{number} " * 10

    rows = [
        *((7, make_text(n), "shared id") for n in range(1000)),
        *((None, make_text(n), "no id") for n in range(1000)),
        *[(8, make_text(0), None)] * 1000,
    ]
    documents = table(spark, SCHEMA, rows)
    config = MixtureConfig([1])
    mixture = compute_mixture(documents, config)
    assert (
        collect_sorted_rows(mixture.groupBy("source").sum("taken"), "sum(taken)")
        == [(15_000,)] * 3
    )
    counts_by_source = mix_documents(documents, config).groupBy("source").count()
    assert collect_sorted_rows(counts_by_source, "count") == [(1500,)] * 3
    mixture.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
