"""Test that every pipeline stage takes effect and clean documents pass through unchanged."""

import hashlib
import random

import pytest

import corpus_pipeline
from marketlens.sources.scratch import materialize
from tests.llm.corpus import sentences, table
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
LONG_TEXT = sentences(random.Random(2), 22_000)


def make_documents_df(spark, rows):
    full_rows = (
        (doc_id, text, None, source, text and len(text))
        for doc_id, text, source in rows
    )
    return table(
        spark, SCHEMA, [(*row, n_chars or None) for *row, n_chars in full_rows]
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write synthetic clean and junk documents with duplicates, a shared passage and edge cases."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {doc_id: sentences(rng, 12) for doc_id in range(60)}
    junk_texts = {
        doc_id: sentences(rng, 5).upper().replace(" ", "!! ")
        for doc_id in range(60, 80)
    }
    unique_text = sentences(rng, 12)
    edge_cases = {
        80: clean_texts[0],
        81: f"{clean_texts[1]} More.",
        82: unique_text + clean_texts[2][:400],
        83: None,
        84: "",
    }
    rows = [
        (doc_id, text, [None, "a"][doc_id % 2])
        for doc_id, text in (clean_texts | junk_texts | edge_cases).items()
    ]
    documents_df = make_documents_df(spark, [*rows, rows[5], (None, unique_text, "a")])
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(80)]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir), clean_texts | {82: unique_text}


def test_output_mixture_contains_all_and_only_clean_texts(spark, corpus):
    data_dir, expected_texts = corpus
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
    )
    digests = {
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    }
    assert set(actual) == digests
    assert len(actual) == pytest.approx(1.5 * len(expected_texts), rel=0.1)


@pytest.fixture(scope="module")
def stage_runs(spark, corpus, pool):
    blank_rows = [(None, None, None), (1, None, None), (1, None, None), (2, "", "a")]
    inputs = {
        "no rows": make_documents_df(spark, []),
        "only nulls and blanks": make_documents_df(spark, blank_rows),
    }
    inputs["one very long text"] = make_documents_df(spark, [(1, LONG_TEXT, "a")])

    def run_stage(stage, input_df):
        return input_df, materialize(stage(spark, input_df, corpus[0]))

    return {
        (name, case): pool.submit(run_stage, stage, input_df)
        for name, stage in STAGES.items()
        for case, input_df in inputs.items()
    }


@pytest.mark.parametrize(("name", "rows_left"), list(zip(STAGES, [0, 2, 2, 0, 4])))
def test_each_stage_handles_empty_and_blank_input(stage_runs, name, rows_left):
    assert stage_runs[name, "no rows"].result()[1].count() == 0
    input_df, result_df = stage_runs[name, "only nulls and blanks"].result()
    assert result_df.count() == rows_left
    assert result_df.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_preserves_very_long_text(stage_runs, name):
    _, result_df = stage_runs[name, "one very long text"].result()
    digest_expr = "sha2(text, 256)" if "text" in result_df.columns else "decoded_sha256"
    expected = hashlib.sha256(LONG_TEXT.encode()).hexdigest()
    assert collect_sorted_rows(result_df.selectExpr(digest_expr).distinct()) == [
        (expected,)
    ]
