"""Player value metrics: totals, spend ranks, RFM scores and spend concentration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    unix_date,
    when,
    year,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import ceil_div, share
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.partitions import repartition_by_id
from marketlens.operators.ranking import (
    with_dense_ranks,
    with_row_number,
    with_ntile_scores,
)
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import (
    get_buyer_transactions,
    is_free,
    is_paid,
    sum_money,
    paid_amount,
    purchased_on,
    transactions,
    aggregate_user_totals,
)
from marketlens.sources.scratch import materialize


def summarise_players(
    players: DataFrame, segments: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each player's counts, spend and first/last purchase dates. Non-buyers total zero."""
    aggregates = {
        "logged_rows": F.sum("copies"),
        "transactions": count("*"),
        "priced": count("amount"),
        "zero_priced": count_if(is_free()),
        "distinct_items": count_distinct("item_id"),
        "active_days": count_distinct("day"),
        "spend": sum_money(paid_amount()),
    }
    user_totals_df = (
        repartition_by_id(purchases, "txn_id")
        .groupBy("txn_id", "user_id", "item_id", "amount", purchased_on().alias("day"))
        .agg(count("*").alias("copies"))
        .groupBy("user_id")
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
            F.min("day").alias("first_on"),
            F.max("day").alias("last_on"),
        )
    )
    return (
        players.join(segments, "segment_id", "left")
        .join(user_totals_df, "user_id", "left")
        .withColumns({name: zeroifnull(name) for name in aggregates})
        .select("user_id", "payer", "segment", *aggregates, "first_on", "last_on")
    )


def rank_buyers_by_spend(purchases: DataFrame) -> DataFrame:
    """Return each buyer's share of total spend and dense ranks by spend and transaction count."""
    paid_df = transactions(purchases.filter(is_paid() & filled("user_id")))
    buyers_df = materialize(
        aggregate_user_totals(paid_df).select("user_id", "purchases", "spend")
    )
    rank_metrics = {"spend_rank": col("spend"), "purchases_rank": col("purchases")}
    spend_share = share(col("spend"), global_aggregate(buyers_df, F.sum("spend")))
    return with_dense_ranks(buyers_df, "user_id", rank_metrics).select(
        *buyers_df.columns, spend_share.alias("spend_share"), *rank_metrics
    )


def compute_rfm_scores(purchases: DataFrame, num_tiles: int = 5) -> DataFrame:
    """Score buyers on recency, frequency and spend in equal-frequency buckets, where 1 is worst."""
    buyers_df = materialize(
        aggregate_user_totals(get_buyer_transactions(purchases)).drop("first_on")
    )
    rfm_metrics = {
        "recency_score": unix_date("last_on"),
        "frequency_score": col("purchases"),
        "spend_score": col("spend"),
    }
    recency_days = datediff(global_aggregate(buyers_df, F.max("last_on")), "last_on")
    return with_ntile_scores(buyers_df, "user_id", rfm_metrics, num_tiles).select(
        "user_id",
        recency_days.alias("recency_days"),
        "purchases",
        "spend",
        *rfm_metrics,
    )


def spend_concentration(purchases: DataFrame) -> DataFrame:
    """Return the spend share of the top 1% and 10% of buyers and the Gini index for each year."""
    yearly_spend_df = materialize(
        get_buyer_transactions(purchases)
        .groupBy(year("purchased_at").alias("purchase_year"), "user_id")
        .agg(sum_money("amount").alias("spend"))
    )
    position = col("position")
    buyer_count = col("group_rows")
    spend = col("spend")

    def top_share(divisor: int) -> Column:
        is_top_buyer = position > buyer_count - ceil_div(buyer_count, divisor)
        return share(F.sum(when(is_top_buyer, spend)), F.sum(spend))

    gini_numerator = F.sum((2 * position - buyer_count - 1) * spend)
    return (
        with_row_number(
            build_ordered_groups(
                yearly_spend_df, ["purchase_year"], ["spend", "user_id"]
            )
        )
        .groupBy("purchase_year")
        .agg(
            count("*").alias("buyers"),
            sum_money(spend).alias("spend"),
            top_share(100).alias("top_1_share"),
            top_share(10).alias("top_10_share"),
            (share(gini_numerator, F.sum(spend)) / count("*")).alias("gini"),
        )
    )
