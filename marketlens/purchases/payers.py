"""Payer metrics, overall and by character segment.

Purchases are aggregated per user before being joined to players, so very active accounts do not
skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import ratio, share, whole_quotient
from marketlens.operators.rank_sums import rank_sum_test
from marketlens.operators.summaries import with_group_aggregates
from marketlens.purchases.log import PurchaseLog, Purchases
from marketlens.purchases.terms import (
    is_paid,
    is_payer,
    sum_money,
    payer_group,
    transactions,
    aggregate_user_totals,
)
from marketlens.sources.scratch import materialize


def payer_share(players: DataFrame) -> DataFrame:
    """Return one row with player and payer counts, and the payer share among non-null flags."""
    return players.agg(
        count("*").alias("users"),
        nullifzero(count_if(is_payer())).alias("payers"),
        avg("payer").alias("payer_share"),
    )


def payer_share_by_segment(players: DataFrame, segments: DataFrame) -> DataFrame:
    """Count players and payers per segment name. `payers` is null if zero or the name is null."""
    payers = when(filled("segment"), nullifzero(F.sum("payers")))
    return (
        segments.join(_count_by_segment(players), "segment_id", "left")
        .groupBy("segment")
        .agg(zeroifnull(F.sum("users")).alias("users"), payers.alias("payers"))
        .withColumn("payer_share", _rounded_share("payers", "users"))
    )


def payer_activity(players: DataFrame, purchases: Purchases) -> DataFrame:
    """Compute buyers, transactions per buyer and spend per buyer for each payer flag value.

    A null flag produces a separate `non_paying` row. Spend includes duplicate rows.
    """
    buyer_count = count("*")
    spend_per_buyer = ratio(sum_money("spend"), buyer_count, half_even=True)
    return (
        PurchaseLog.of(purchases)
        .buyers()
        .join(players, "user_id")
        .groupBy("payer")
        .agg(
            payer_group().alias("payer_group"),
            buyer_count.alias("buyers"),
            whole_quotient(F.sum("transactions"), buyer_count).alias(
                "purchases_per_buyer"
            ),
            spend_per_buyer.cast("bigint").alias("spend_per_buyer"),
        )
        .drop("payer")
    )


def segment_activity(
    players: DataFrame, purchases: Purchases, segments: DataFrame
) -> DataFrame:
    """Compute the player, buyer and paying buyer funnel for each segment with paying buyers."""
    funnel = (
        players.join(PurchaseLog.of(purchases).spenders(), "user_id", "left")
        .groupBy("segment_id")
        .agg(
            count("*").alias("users"),
            count("purchases").alias("buyers"),
            count_if(filled("purchases") & is_payer()).alias("paying_buyers"),
            F.sum("purchases").alias("purchases"),
            sum_money("spend").alias("spend"),
        )
        .filter(col("paying_buyers") > 0)
    )

    def spend_per(count_col: str) -> Column:
        return ratio(col("spend"), col(count_col), half_even=True).cast("bigint")

    return (
        funnel.join(segments, "segment_id")
        .select(
            "segment",
            "users",
            "buyers",
            _rounded_share("buyers", "users").alias("buyer_share"),
            _rounded_share("paying_buyers", "buyers").alias("payer_share_of_buyers"),
            ratio(col("purchases"), col("buyers"))
            .cast("bigint")
            .alias("purchases_per_buyer"),
            spend_per("purchases").alias("amount_per_purchase"),
            spend_per("buyers").alias("spend_per_buyer"),
        )
        .orderBy(desc("buyers"))
    )


def segment_payer_test(
    players: DataFrame, segments: DataFrame, critical_z: float = 1.96
) -> DataFrame:
    """Run a two-proportion z-test of each segment's payer share against all other segments."""
    counts = _count_by_segment(players.filter(col("payer").isin(0, 1)))
    matched_counts = materialize(counts.join(segments, "segment_id", "left_semi"))
    totals = {"all_users": F.sum("users"), "all_payers": F.sum("payers")}

    users, payers = col("users"), col("payers")
    other_users = col("all_users") - users
    pooled_share = share(col("all_payers"), col("all_users"))
    difference = share(payers, users) - share(col("all_payers") - payers, other_users)
    variance = (
        pooled_share * (1 - pooled_share) * (1 / users + share(lit(1), other_users))
    )
    z_score = try_divide(difference, sqrt(variance))
    return with_group_aggregates(matched_counts, [], totals).select(
        *matched_counts.columns,
        share(payers, users).alias("payer_share"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > critical_z, lit(False)).alias("differs"),
    )


def payer_difference_test(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Run rank-sum tests of paying against non-paying buyers, on paid transactions and on spend.

    Ranking keeps a few outlier accounts from dominating the result. Each segment is tested, and
    the overall test has a null `segment_id`. Buyers with an unknown payer flag are excluded.
    """
    paid_transactions = transactions(purchases.filter(is_paid()).drop("item_id"))
    buyers = players.filter(col("payer").isin(0, 1)).join(
        aggregate_user_totals(paid_transactions), "user_id"
    )
    segment_ids = explode(array_union(array("segment_id"), array(lit(None))))
    unpivoted = buyers.withColumns(
        {"segment_id": segment_ids, "pays": is_payer()}
    ).unpivot(["segment_id", "pays"], ["purchases", "spend"], "measure", "value")
    column_renames = {
        "first": "payers",
        "second": "non_payers",
        "ahead_share": "payer_ahead_share",
    }
    test_results = rank_sum_test(unpivoted, ["segment_id", "measure"], "value", "pays")
    return test_results.withColumnsRenamed(column_renames)


def _count_by_segment(players: DataFrame) -> DataFrame:
    return players.groupBy("segment_id").agg(
        count("*").alias("users"), count_if(is_payer()).alias("payers")
    )


def _rounded_share(numerator_col: str, denominator_col: str) -> Column:
    return ratio(col(numerator_col), col(denominator_col), 3).cast("double")
