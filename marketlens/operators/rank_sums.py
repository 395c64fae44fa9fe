"""The Mann-Whitney U (rank-sum) test, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide

from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.sequences import with_running_total
from marketlens.sources.scratch import materialize

# Pair counts overflow 64-bit integers at a few billion rows.
_COUNT_TYPE = "decimal(18,0)"


def rank_sum_test(
    df: DataFrame, keys: Sequence[str], value_col: str, first_sample_col: str
) -> DataFrame:
    """Test per group whether non-null `value_col` tends to be greater where `first_sample_col` is true.

    Returns the sample sizes `first` and `second`, the fraction of pairs in which the first sample
    has the greater value (`ahead_share`, with ties counting half), and its tie-corrected `z_score`.
    Both statistics are null if a sample is empty, and `z_score` is also null if all values are
    equal. Equal values are aggregated before the shuffle, and pairs are never enumerated.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count_if(first_sample_col).alias("first"), count("*").alias("tied")
    )
    ordered_groups = build_ordered_groups(materialize(counts), keys, [value_col])
    ranked = with_running_total(ordered_groups, col("tied"), "at_most", "size")
    num_tied = col("tied")
    group_size = col("size")
    num_below = col("at_most") - num_tied
    num_above = group_size - col("at_most")
    sums = ranked.groupBy(*keys).agg(
        F.sum("first").alias("first"),
        F.sum(num_tied - col("first")).alias("second"),
        # U1 - U2. Pairs within the first sample cancel out.
        F.sum(
            col("first").cast(_COUNT_TYPE) * (num_below - num_above).cast(_COUNT_TYPE)
        ).alias("lead"),
        # Tie correction n^3 - sum(t^3), rearranged to avoid catastrophic cancellation.
        F.sum(
            num_tied.cast("double") * (group_size - num_tied) * (group_size + num_tied)
        ).alias("spread"),
    )
    n1, n2, u_diff = (col(name).cast("double") for name in ("first", "second", "lead"))
    num_pairs, n = n1 * n2, n1 + n2
    u_diff_variance = try_divide(num_pairs * col("spread"), 3 * n * (n - 1))
    return sums.select(
        *keys,
        "first",
        "second",
        try_divide(num_pairs + u_diff, 2 * num_pairs).alias("ahead_share"),
        try_divide(u_diff, sqrt(u_diff_variance)).alias("z_score"),
    )
