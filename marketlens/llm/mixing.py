"""Resample data sources to target mixture weights, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.llm.tables import text_or_empty
from marketlens.llm.words import WORD_PATTERN
from marketlens.operators.joins import join_null_safe, lookup_join
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_row_number
from marketlens.sources.scratch import Store, materialize, scratch_tables

_SAMPLING_KEY_BITS = 63


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources. Sizes are measured in words.

    A total of `budget` times the corpus size is allocated to the sources according to `weights`,
    with each source capped at `max_epochs` times its own size. Weights are either a DataFrame of
    `source` and `weight`, where a missing source has weight zero, or a sequence of numbers assigned
    round-robin to the sources in code point order, nulls last.
    """

    weights: DataFrame | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 42


DEFAULT_MIXTURE_CONFIG = MixtureConfig()


def compute_mixture(
    documents: DataFrame, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Return each row's `size`, `copies` and words `taken`, with its `source_size` and `target`.

    Every document is repeated once per full epoch in its source's target. For the remaining
    fraction of an epoch, documents are sampled in a seeded order until the total is closest to the
    target, so a source deviates from it by at most half a document.

    Null text has size 0, and a null source is treated as a separate source. A source with no words
    gets no copies. Every row is counted and sampled independently, including duplicate rows and
    rows with a duplicate or null id.
    """
    doc_sizes = materialize(_compute_document_sizes(documents, config.seed))
    return _with_copy_counts(doc_sizes, _build_sampling_plan(doc_sizes, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_documents(
    documents: DataFrame, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Repeat each row, with all its columns, according to its `copies` from `compute_mixture`."""
    with scratch_tables() as store:
        plan = _build_sampling_plan(
            store(_compute_document_sizes(documents, config.seed)), config
        )
    packed = documents.select(
        "source", _sampling_key(config.seed), struct("*").alias("row")
    )
    repetitions = explode(array_repeat(lit(0), col("copies")))
    return _with_copy_counts(packed, plan).select("row", repetitions).select("row.*")


def with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a `target` column, computed from `source_size` and `weight` by capped water-filling.

    Sources whose share exceeds their cap are clamped, and the excess is redistributed to the others
    by weight, which may clamp more of them. If the caps cannot absorb the budget, every source ends
    at its cap.
    """
    cap = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_clamped, cap).otherwise(0)
        )
        n_clamped, next_level = sources.agg(
            count_if(is_clamped),
            try_divide(remaining_budget, F.sum(when(~is_clamped, weight))),
        ).first()
        if n_clamped == prev_n_clamped or next_level is None:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, next_level)
        prev_n_clamped = n_clamped


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return documents.select("doc_id", "source", size.alias("size"), _sampling_key(seed))


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key for sampling. It is a hash, so it is stable across retries."""
    hashed = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - _SAMPLING_KEY_BITS).alias("ticket")


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    def add_copies(subset: DataFrame, is_sampled: Column) -> DataFrame:
        copies = col("epochs") + when(is_sampled, 1).otherwise(0)
        return subset.select(*joined.columns, copies.alias("copies"))

    joined = lookup_join(df, plan, ["source"])
    sampling_key = col("ticket")
    cutoff = col("last_ticket")
    if plan.filter(filled("last_rows")).isEmpty():
        return add_copies(joined, sampling_key <= cutoff)
    # Only duplicates tied at the cutoff need row numbers, assigned in slices if there are many.
    is_tied = filled("last_rows") & (sampling_key == cutoff)
    row_hash = xxhash64(struct(*df.columns).cast("string")).alias("content")
    tied_rows = materialize(joined.filter(is_tied).select("*", row_hash))
    numbered = with_row_number(build_ordered_groups(tied_rows, ["source"], ["content"]))
    untied_rows = add_copies(joined.filter(~is_tied), sampling_key <= cutoff)
    return untied_rows.union(add_copies(numbered, col("position") <= col("last_rows")))


def _build_sampling_plan(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's size, `target`, full `epochs` and extra-copy cutoff `last_ticket`."""
    with scratch_tables() as store:
        sources = store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weighted = store(_with_weights(sources, config.weights))
        epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
        targets = with_targets(weighted, config.budget, config.max_epochs).withColumn(
            "epochs", epochs
        )
        cutoffs = _find_sampling_cutoffs(doc_sizes, targets, store)
        return materialize(join_null_safe(targets, cutoffs, ["source"], "left"))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        joined = join_null_safe(sources, source_weights, ["source"], "left")
        return joined.withColumn("weight", greatest("weight", lit(0.0)))
    ranked = with_row_number(
        build_ordered_groups(sources, [], [col("source").isNull(), "source"])
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return ranked.select(*sources.columns, weight.alias("weight"))


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, store: Store
) -> DataFrame:
    """Find the sampling cutoff for each source that has a fractional epoch to fill.

    The cutoff is the sampling key `last_ticket`. If it falls among duplicates that share this key,
    `last_rows` is the number of them to sample.

    To avoid sorting an entire source, sampling keys are range-bucketed. Cumulative bucket sizes
    identify the bucket containing the cutoff, and only that bucket is sorted. Each step sorts about
    the square root of the row count.
    """
    bucket_shift = _SAMPLING_KEY_BITS - (doc_sizes.count().bit_length() + 1) // 2
    bucketed = doc_sizes.withColumn("lot", shiftright("ticket", bucket_shift))

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    bucket_sizes = bucketed.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    partial_epoch_size = col("target") - col("epochs") * col("source_size")
    remaining = col("wanted")
    cutoff_buckets = store(
        join_null_safe(bucket_sizes, targets, ["source"])
        .withColumn("wanted", partial_epoch_size - cumulative_size_before("lot"))
        .filter((remaining > 0) & (remaining <= col("size")))
        .select("source", "lot", "wanted")
    )
    size_per_row = col("size") / col("rows")
    is_sampled = col("before") + size_per_row / 2 < remaining
    cutoff_key = when(is_sampled, col("ticket")).otherwise(
        shiftleft("lot", bucket_shift) - 1
    )
    rows_needed = ceil(try_divide(remaining - col("before"), size_per_row) - 0.5)
    cutoff_rows = when(is_sampled & (rows_needed < col("rows")), rows_needed)
    return (
        lookup_join(bucketed, cutoff_buckets, ["source", "lot"], "inner")
        .groupBy("source", "lot", "wanted", "ticket")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .withColumn("before", cumulative_size_before("ticket"))
        .groupBy("source")
        .agg(
            F.max(cutoff_key).alias("last_ticket"),
            F.max(cutoff_rows).alias("last_rows"),
        )
    )
