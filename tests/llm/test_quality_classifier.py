"""Test that CRF inference is exact and the classifier separates junk from prose on unseen data."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from marketlens.llm import queries
from marketlens.llm.quality import crf
from marketlens.llm.quality.classifier import QualityClassifier, is_held_out
from marketlens.llm.quality.crf import LineSequences, LineField
from marketlens.llm.quality.line_features import compute_line_features
from marketlens.llm.words import Lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sentences, table, split_words
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(chance, lines):
    """Generate low-quality lines of uppercase text with exclamation marks."""
    return sentences(chance, lines).upper().replace(" ", "!! ")


def brute_force_quality_score(text, model):
    """Return the expected fraction of a single text in good lines by enumerating all labellings."""
    if not (
        lengths := [len(line) for line in (text or "").split("\n") if split_words(line)]
    ):
        return 0.0
    line_features = compute_line_features(Lines.of(pa.array([text])))
    padding = [0] * (line_features.shape[1] + 1)
    deltas = [
        padding,
        *([*(current - previous), 1] for previous, current in pairwise(line_features)),
        padding,
    ]
    features = [
        [*line, *before, *after, 1]
        for line, (before, after) in zip(line_features, pairwise(deltas))
    ]
    labellings = np.array(list(product([0, 1], repeat=len(lengths))))
    n_agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    potentials = np.exp(
        labellings @ (features @ model.weights) + model.coupling * n_agreements
    )
    return np.average(labellings @ lengths / sum(lengths), weights=potentials)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    texts = [
        (junk if n % 4 == 0 else sentences)(rng, rng.randint(1, 8)) for n in range(400)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(403)),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return QualityClassifier.train(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )


def test_forward_backward_matches_brute_force():
    line_counts = np.array([1, 0, 5, 3])
    coupling = 0.7
    unary_scores = np.random.default_rng(1).normal(0, 2, line_counts.sum())
    marginals, expected_agreements = [], 0
    for log_odds in np.split(unary_scores, [1, 6]):
        labellings = np.array(list(product([0, 1], repeat=len(log_odds))))
        n_agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        potentials = np.exp(labellings @ log_odds + coupling * n_agreements)
        marginals += list(potentials @ labellings / potentials.sum())
        expected_agreements += potentials @ n_agreements / potentials.sum()
    actual = LineSequences(np.zeros((9, 1)), np.ones(9), line_counts).forward_backward(
        unary_scores, coupling
    )
    assert actual[0] == pytest.approx(marginals)
    assert actual[1] == pytest.approx(expected_agreements)


def test_gradient_matches_finite_differences(monkeypatch):
    rng = np.random.default_rng(2)
    line_counts = np.array([1, 4, 3, 6])
    objectives = []
    monkeypatch.setattr(
        crf, "_minimise", lambda loss, start: objectives.append(loss) or start
    )
    sequences = LineSequences(
        rng.normal(size=(14, 2)), rng.integers(1, 80, 14), line_counts
    )
    n_params = (
        len(LineField.fit(sequences, np.array([True, False, True, False])).weights) + 1
    )
    [objective], params = objectives, rng.normal(0, 0.5, n_params)
    steps = np.eye(n_params) * 1e-6
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in steps
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, rel=1e-3, abs=1e-4)


def test_marginals_are_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(2)
    sequences = LineSequences(rng.random((20, 2)), np.ones(20), np.array([3, 0, 16, 1]))
    model = LineField(rng.normal(size=sequences.features(0, 1).shape[1]), 0.7)
    single_batch_marginals = model.marginals(sequences)
    monkeypatch.setattr(crf, "_LINES_PER_STEP", 3)
    assert (model.marginals(sequences) == single_batch_marginals).all()


def test_mixed_text_gets_per_line_labels_and_length_weighted_score(spark, classifier):
    rng = random.Random(2)
    text = f"{sentences(rng, 4)}\n\n{junk(rng, 4)}\n{sentences(rng, 4)}"
    [(score, marginals)] = (
        documents(spark, [(1, text)]).select(classifier.assess()).first()
    )
    assert [marginal > 0.5 for marginal in marginals] == [True] * 4 + [False] * 4 + [
        True
    ] * 4
    lengths = [len(line) for line in text.split("\n") if line]
    assert score == pytest.approx(np.average(marginals, weights=lengths), abs=1e-6)


def test_document_scores_match_brute_force(spark, classifier):
    rng = random.Random(4)
    generator_lists = (
        rng.choices([junk, sentences], k=rng.randint(1, 10)) for _ in range(60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate(rng, 1) for generate in generators)
            for generators in generator_lists
        ),
    ]
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.assess()["score"]
    )
    expected = [brute_force_quality_score(text, classifier.field) for text in texts]
    assert [score for _, score in collect_sorted_rows(result_df)] == pytest.approx(
        expected
    )


def test_filter_keeps_good_rows_and_drops_junk_and_blank_rows(spark, classifier):
    rng = random.Random(3)
    good_text = sentences(rng, 3)
    long_text = sentences(rng, 20_000)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, long_text),
        (3, junk(rng, 3)),
    ]
    rows += [(4, None), (5, " ")]
    filtered_df = classifier.keep_good(input_df := documents(spark, rows))
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (1,), (2,)]


def test_training_without_labels_gives_uniform_line_probabilities(spark):
    documents_df = documents(spark, [(1, "some words"), (2, "")])
    untrained = QualityClassifier.train(documents_df, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        documents_df.select("doc_id", untrained.assess()["score"])
    ) == [(1, 0.5), (2, 0.0)]


def test_held_out_accuracy(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored_df = (
        queries.quality_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    scored_pdf = scored_df.toPandas()
    assert (scored_pdf["predicted"] == scored_pdf["quality"]).mean() > 0.95
    assert scored_pdf["score"].between(0, 1).all()


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts.sort_by("text"), tmp_path / "documents.parquet")
    baseline_df = queries.quality_scores(spark, small_dir)
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(baseline_df)
