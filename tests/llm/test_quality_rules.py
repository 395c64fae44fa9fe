"""Test that text statistics are exact and thresholds are only as strict as the labels certify."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, xxhash64

from marketlens.llm import queries
from marketlens.llm.quality.rules import (
    QUALITY_RULES,
    binomial_cdf,
    apply_quality_rules,
)
from marketlens.llm.quality.statistics import COUNT_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    load_sample_texts,
    sentences,
    table,
    split_words,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
TABLES = ("documents", "labels")


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference_and_only_base_rules_apply_without_labels(
    spark, small_dir
):
    rng = random.Random(1)
    threshold_text = f"a b c d e {generate_random_text(rng, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n \n \nx\nx \nx\r\n",
        "a " * 12,
        threshold_text,
        f"{threshold_text} a b c d e",
    ]
    texts += [
        generate_random_text(rng, 400_000),
        *load_sample_texts(small_dir).values(),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows = [(None, threshold_text, "en"), *rows, rows[-1]]
    result_df = apply_quality_rules(
        table(spark, DOCUMENTS_SCHEMA, rows), table(spark, LABELS_SCHEMA, [])
    )
    counts = [(doc_id, *reference_text_stats(text)) for doc_id, text, _ in rows]
    expected = [(*row, not row[-1]) for row in counts]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept"
        )
        == expected
    )


def test_thresholds_are_calibrated_per_stratum(spark):
    rng = random.Random(2)

    def generate_text_with_symbols(symbols):
        return sentences(rng, 4).replace(" ", f"{symbols} ")

    # The data is built so that text that is junk in prose is normal in code. With three strata,
    # 70 error-free labels are too few, although they would be enough for a single stratum.
    cases = [
        (None, "", 1, 150),
        (None, "*", 0, 20),
        ("code", "*", 1, 150),
        ("code", "****", 0, 20),
        ("rare", "", 1, 70),
        ("rare", "*", 0, 20),
    ]
    rows = [
        (lang, generate_text_with_symbols(symbols), quality)
        for lang, symbols, quality, size in cases
        for _ in range(size)
    ]
    documents = [(doc_id, text, lang) for doc_id, (lang, text, _) in enumerate(rows)]
    labels = [(doc_id, quality) for doc_id, (*_, quality) in enumerate(rows)]
    result_df = apply_quality_rules(
        table(spark, DOCUMENTS_SCHEMA, documents * 2),
        table(spark, LABELS_SCHEMA, [*labels * 2, (0, None)]),
    )
    outcomes = {
        (rows[row.doc_id][0], rows[row.doc_id][2], row.kept)
        for row in result_df.collect()
    }
    assert outcomes == {
        (lang, quality, quality == 1 or lang == "rare") for lang, _, quality, _ in cases
    }


def test_thresholds_limit_false_rejections(spark):
    rng = random.Random(3)
    texts = [
        sentences(rng, 4).replace(" ", "* " if n < 230 else " ") for n in range(500)
    ]
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [(n, text, "en") for n, text in enumerate(texts)]
    )
    # Rejecting texts with asterisks would remove 200 bad documents, but also 10% of the good ones.
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n >= 200)) for n in range(500)])
    assert (
        apply_quality_rules(documents_df, labels_df)
        .where("doc_id >= 200 AND NOT kept")
        .count()
        <= 15
    )


def test_rules_drop_junk_and_keep_good_sample_documents(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    result_df = (
        queries.rule_verdicts(spark, large_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rates = (
        result_df.select("quality", "kept").toPandas().groupby("quality")["kept"].mean()
    )
    assert keep_rates[1] > 0.98
    assert keep_rates[0] < 0.4


def test_false_rejection_rate_is_low_on_held_out_documents(spark, large_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{name}.parquet") for name in TABLES
    )
    is_calibration = xxhash64("doc_id") % 2 == 0
    result_df = apply_quality_rules(documents_df, labels_df.where(is_calibration))
    held_out_df = result_df.join(labels_df.where(~is_calibration), "doc_id").where(
        "quality = 1 AND NOT base_failed"
    )
    strata = collect_sorted_rows(
        held_out_df.groupBy("stratum", "level").agg(avg(col("kept").cast("int")))
    )
    assert all(
        level is not None and keep_rate >= 0.95 for _, level, keep_rate in strata
    )


def test_levels_and_decisions_match_sequential_search(spark):
    rng, rows, is_good = random.Random(4), [], {}
    for doc_id in range(1500):
        lang, symbol_rate = rng.choice(["de", "en", None]), rng.random() ** 4
        words = sentences(rng, 3).split(" ")
        rows.append(
            (
                doc_id,
                " ".join(w + "*" * (rng.random() < symbol_rate) for w in words),
                lang,
            )
        )
        is_good[doc_id] = symbol_rate < rng.uniform(0.1, 0.4 if lang else 1.5)
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(label)) for doc_id, label in is_good.items()],
    )
    result_rows = apply_quality_rules(
        table(spark, DOCUMENTS_SCHEMA, rows), labels_df
    ).collect()

    def fails_any_rule(row, level):
        return any(
            row[rule.part] / row[rule.whole]
            > rule.lenient * (rule.strict / rule.lenient) ** (level / 39)
            for rule in QUALITY_RULES
        )

    for lang in ("de", "en", None):
        stratum_rows, certified_levels = [
            row for row in result_rows if row.stratum == lang
        ], []
        n_good = sum(is_good[row.doc_id] for row in stratum_rows)
        for level in range(40):
            rejected = Counter(
                is_good[row.doc_id]
                for row in stratum_rows
                if fails_any_rule(row, level)
            )
            cdf_numerator = sum(
                math.comb(n_good, n) * 19 ** (n_good - n)
                for n in range(rejected[True] + 1)
            )
            if 3 * cdf_numerator / 20**n_good > 0.05:
                break
            certified_levels.append((rejected[True] - rejected[False], level))
        _, best_level = min(certified_levels)
        assert best_level > 0
        assert all(
            (row.level, row.kept) == (best_level, not fails_any_rule(row, best_level))
            for row in stratum_rows
        )


@pytest.mark.parametrize(
    ("hits", "trials"), [(0, 0), (0, 59), (3, 200), (40, 200), (9, 9)]
)
def test_binomial_cdf_matches_exact_value(hits, trials):
    cdf_numerator = sum(
        math.comb(trials, n) * 19 ** (trials - n) for n in range(hits + 1)
    )
    assert binomial_cdf(hits, trials, 1 / 20) == pytest.approx(
        cdf_numerator / 20**trials, rel=1e-10
    )
