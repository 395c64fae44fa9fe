"""Exact rank correlations, computed from value counts rather than sorted rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import clamp
from marketlens.operators.distributions import with_cumulative_counts
from marketlens.operators.joins import lookup_join
from marketlens.sources.scratch import materialize, scratch_tables

_SIDES = ["a", "b"]


def compute_rank_correlations(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the Spearman `correlation` for each group and pair of measures.

    `measure_a` precedes `measure_b` in `measures`. Only rows where both are non-null are used, and
    `rows` is their count. Ties get their average rank. The correlation is null if either measure
    is constant over those rows.
    """
    group_keys = [*keys, "measure_a", "measure_b"]
    count = col("count")
    pairs = inline(
        array(*(_measure_pair_struct(*names) for names in combinations(measures, 2)))
    )
    with scratch_tables() as store:
        pair_counts = store(
            df.select(*keys, pairs).groupBy(*group_keys, *_SIDES).count()
        )
        value_counts = store(
            pair_counts.filter(filled(*_SIDES))
            .unpivot([*group_keys, "count"], _SIDES, "measure", "value")
            .groupBy(*group_keys, "measure", "value")
            .agg(F.sum(count).alias("occurrences"))
        )
        # Twice the difference between a value's average rank and the overall mean rank.
        centred_rank = (2 * col("at_most") - col("occurrences") - col("total")).cast(
            "double"
        )
        ranks = store(with_cumulative_counts(value_counts, group_keys))
        for side in _SIDES:
            side_ranks = ranks.filter(col("measure") == side)
            lookup = side_ranks.select(
                *group_keys,
                col("value").alias(side),
                centred_rank.alias(f"rank_{side}"),
            )
            pair_counts = lookup_join(pair_counts, lookup, [*group_keys, side])

        def sum_products(left: str, right: str) -> Column:
            return F.sum(count * col(f"rank_{left}") * col(f"rank_{right}"))

        correlation = try_divide(
            sum_products("a", "b"),
            sqrt(sum_products("a", "a") * sum_products("b", "b")),
        )
        return materialize(
            pair_counts.groupBy(*group_keys).agg(
                F.sum(when(filled(*_SIDES), count).otherwise(0)).alias("rows"),
                clamp(correlation, -1.0, 1.0).alias("correlation"),
            )
        )


def _measure_pair_struct(measure_a: str, measure_b: str) -> Column:
    return struct(
        lit(measure_a).alias("measure_a"),
        lit(measure_b).alias("measure_b"),
        when(filled(measure_b), col(measure_a).cast("double")).alias("a"),
        when(filled(measure_a), col(measure_b).cast("double")).alias("b"),
    )
