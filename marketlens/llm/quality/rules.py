"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

All rules tighten together over a predefined grid of strictness levels, so every labelled document
can serve as holdout data. Within each stratum, an exact binomial test certifies a level if its
false rejection rate is low enough. Fixed-sequence testing runs from lenient to strict and stops at
the first failure, so the levels need no multiple-testing correction. A Bonferroni correction is
applied across strata (Angelopoulos et al., "Learn then test", 2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    asc,
    col,
    explode,
    get,
    least,
    lit,
    size,
    struct,
    when,
)

from marketlens.functions.numbers import share
from marketlens.llm.quality.statistics import COUNT_COLUMNS, count_texts
from marketlens.llm.tables import resolve_quality_labels, text_or_empty
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import top_per_group
from marketlens.sources.scratch import materialize, scratch_tables

_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when the ratio `part / whole` exceeds a cutoff.

    The cutoff decays geometrically from `lenient` at the first level to `strict` at the last.
    """

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoffs(self, num_levels: int) -> Column:
        """Return an array column of cutoffs, indexed by level."""
        decay = self.strict / self.lenient
        return lit(
            [
                self.lenient * decay ** (level / (num_levels - 1))
                for level in range(num_levels)
            ]
        )

    def rejects(self, cutoff: Column) -> Column:
        """Return whether a document fails the rule at `cutoff`, or null if it has no words."""
        return share(col(self.part), col(self.whole)) > cutoff


# Each rule's cutoffs range from a value never seen in prose to one that ordinary prose may reach.
QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", lenient=0.5, strict=0.005),
    QualityRule("shouting", "n_upper_words", "n_words", lenient=0.95, strict=0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_words", lenient=0.5, strict=0.005),
    QualityRule("long_words", "word_chars", "n_words", lenient=40, strict=7),
    QualityRule("short_words", "n_words", "word_chars", lenient=0.9, strict=0.28),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings that cap the false rejection rate at `max_false_rejection` with `confidence`.

    The bound holds for all strata simultaneously. The rate is measured over good documents that
    pass the base rules, and assumes that the labelled ones are a random sample of them.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = QUALITY_RULES
    levels: int = 40


DEFAULT_RISK_CONTROL = RiskControl()


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk_control: RiskControl = DEFAULT_RISK_CONTROL,
) -> DataFrame:
    """Return the text counts, `base_failed`, `kept` and `failed_rules` for each row.

    The base rules reject texts with fewer than 10 words (including null and empty texts) or with
    over 20 percent of their words in repeated n-grams. The other rules apply at the `level` that
    `calibrate_cutoffs` selects for the row's stratum; null is a stratum of its own. If there are
    too few labels to certify any level, `level` is null and those rules reject nothing. Duplicate
    rows are each evaluated, but count only once in calibration.
    """
    counts_df = materialize(compute_text_counts(documents, stratum_col))
    cutoffs_df = calibrate_cutoffs(counts_df, labels, risk_control)
    failures = (
        when(rule.rejects(col(rule.name)), rule.name) for rule in risk_control.rules
    )
    failed_rules = array_compact(array(*failures))
    return lookup_join(counts_df, cutoffs_df, ["stratum"]).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        "stratum",
        "level",
        failed_rules.alias("failed_rules"),
    )


def compute_text_counts(documents: DataFrame, stratum_col: str) -> DataFrame:
    """Return `doc_id`, `stratum`, the `COUNT_COLUMNS` and `base_failed` for each row."""
    texts_df = documents.select(
        col("doc_id").cast("bigint"),
        col(stratum_col).cast("string").alias("stratum"),
        text_or_empty(),
    )
    schema = ", ".join(
        ["doc_id bigint, stratum string", *(f"{name} bigint" for name in COUNT_COLUMNS)]
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )
    return texts_df.mapInArrow(count_texts, schema).withColumn(
        "base_failed", base_failed
    )


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    risk_control: RiskControl = DEFAULT_RISK_CONTROL,
) -> DataFrame:
    """Return the selected `level`, its test statistics and the rule cutoffs for each `stratum`.

    Strata with no certified level are omitted. Every certified level satisfies the guarantee, so
    the one that misclassifies the fewest labelled documents is selected, with ties broken in favour
    of the most lenient.
    """
    with scratch_tables() as store:
        rejections_df = store(
            _count_rejections_by_level(counts_df, labels, risk_control)
        )
        num_strata = rejections_df.filter(col("level") == 0).count()
        p_value = _p_value(risk_control.max_false_rejection)
        level_window = Window.partitionBy("stratum").orderBy("level")
        certified_df = (
            rejections_df.withColumn("p_value", p_value)
            .withColumn("p_value", F.max("p_value").over(level_window))
            .filter(col("p_value") * num_strata <= 1 - risk_control.confidence)
        )
        order_by = [(col("good_rejected") - col("bad_rejected")).asc(), asc("level")]
        selected_df = top_per_group(certified_df, ["stratum"], order_by, 1).drop(
            "place"
        )
        cutoffs = {
            rule.name: get(rule.cutoffs(risk_control.levels), "level")
            for rule in risk_control.rules
        }
        return materialize(selected_df.withColumns(cutoffs))


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the exact binomial P(X <= `successes`), summing terms until they become negligible."""
    if successes < 0:
        return 0.0
    if successes > trials * p:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - p)
    failures = trials - successes
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    term = math.exp(log_comb + successes * math.log(p) + failures * math.log1p(-p))
    total = 0.0
    while total + term > total:
        total += term
        term *= successes * (1 - p) / ((trials - successes + 1) * p)
        successes -= 1
    return total


def _count_rejections_by_level(
    counts_df: DataFrame, labels: DataFrame, risk_control: RiskControl
) -> DataFrame:
    """Count the good, rejected good and rejected bad labelled documents per stratum and level."""
    levels_passed = least(
        *(
            _count_levels_passed(rule, risk_control.levels)
            for rule in risk_control.rules
        )
    )
    histogram_df = (
        counts_df.filter(~col("base_failed"))
        .groupBy("doc_id")
        .agg(F.min(struct(levels_passed.alias("passed"), "stratum")).alias("worst"))
        .join(resolve_quality_labels(labels), "doc_id")
        .groupBy("worst.stratum", "worst.passed", "good")
        .count()
    )

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_good = col("good")
    is_rejected = col("passed") <= col("level")
    return (
        histogram_df.withColumn("level", explode(lit(list(range(risk_control.levels)))))
        .groupBy("stratum", "level")
        .agg(
            count_documents(is_good).alias("good"),
            count_documents(is_good & is_rejected).alias("good_rejected"),
            count_documents(~is_good & is_rejected).alias("bad_rejected"),
        )
    )


def _count_levels_passed(rule: QualityRule, num_levels: int) -> Column:
    return size(
        F.filter(rule.cutoffs(num_levels), lambda cutoff: ~rule.rejects(cutoff))
    )


def _p_value(null_rate: float) -> Column:
    """Return the lower-tail p-value of `good_rejected` under a rejection rate of `null_rate`."""

    @arrow_udf("double")
    def p_value(n_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        count_pairs = zip(n_rejected.to_pylist(), n_good.to_pylist())
        return pa.array(
            [binomial_cdf(*pair, null_rate) for pair in count_pairs], pa.float64()
        )

    return p_value("good_rejected", "good")
