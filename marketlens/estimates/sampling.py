"""Stratified sampling and bootstrap resampling.

All randomness comes from hashing ids with a seed. Unlike a random number generator, this is
deterministic regardless of row order, partitioning and task retries.
"""

import math
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    percentile,
    sequence,
    when,
    xxhash64,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import ceil_div, clamp, share
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_row_number
from marketlens.purchases.terms import is_paid, transactions, aggregate_user_totals
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import materialize

DEFAULT_SEED = 42


def stratified_sample(
    players: DataFrame, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly one in `one_in` players, rounded up, per segment and payer flag.

    The sample weights in each stratum sum to the stratum's size.
    """
    random_order = [xxhash64(lit(seed), "user_id"), "user_id"]
    sample_size = ceil_div(col("group_rows"), one_in)
    return (
        with_row_number(
            build_ordered_groups(players, ["segment_id", "payer"], random_order)
        )
        .filter(col("position") <= sample_size)
        .select(*players.columns, share(col("group_rows"), sample_size).alias("weight"))
    )


def bootstrap_spend_intervals(
    players: DataFrame,
    purchases: DataFrame,
    segments: DataFrame,
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each segment's spend per buyer with a Poisson bootstrap confidence interval.

    Each replicate assigns every buyer a Poisson weight, which approximates sampling with
    replacement (Chamandy et al., "Estimating uncertainty for massive data streams", 2012).
    With partial aggregation, each partition shuffles only one row per segment and replicate.
    """
    paid_transactions = transactions(purchases.filter(is_paid() & filled("user_id")))
    buyers = materialize(
        aggregate_user_totals(paid_transactions)
        .join(players.join(segments, "segment_id", "left_semi"), "user_id")
        .select("segment_id", "user_id", "spend")
        .repartition(get_shuffle_partitions(players.sparkSession), "user_id")
    )

    weight = col("weight")
    tail_prob = (1 - confidence) / 2
    intervals = (
        buyers.withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn(
            "weight", _hash_to_poisson(xxhash64(lit(seed), "user_id", "replicate"))
        )
        .filter(weight > 0)
        .groupBy("segment_id", "replicate")
        .agg(share(F.sum(col("spend") * weight), F.sum(weight)).alias("mean"))
        .groupBy("segment_id")
        .agg(percentile("mean", [tail_prob, 1 - tail_prob]).alias("ends"))
    )
    observed_stats = buyers.groupBy("segment_id").agg(
        F.count("*").alias("buyers"),
        share(F.sum("spend"), F.count("*")).alias("spend_per_buyer"),
        F.min("spend").cast("double").alias("least"),
        F.max("spend").cast("double").alias("most"),
    )
    ci_lower, ci_upper = (
        clamp(col("ends")[i], col("least"), col("most")) for i in (0, 1)
    )
    return observed_stats.join(intervals, "segment_id").select(
        "segment_id",
        "buyers",
        "spend_per_buyer",
        ci_lower.alias("low_end"),
        ci_upper.alias("high_end"),
    )


def _hash_to_poisson(hash_col: Column) -> Column:
    """Map a uniform 64-bit hash to a sample from the Poisson distribution with mean 1.

    The distribution is truncated where an outcome's probability rounds to zero hash values.
    """
    scaled_pmf = (round(2**64 / math.e / math.factorial(k)) for k in count())
    widths = list(takewhile(bool, scaled_pmf))
    cases = (
        when(hash_col < 2**63 - sum(widths[n:]), n - 1) for n in range(1, len(widths))
    )
    return coalesce(*cases, lit(len(widths) - 1))
