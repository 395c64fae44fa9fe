"""Purchase frequency of regular buyers. All metrics include duplicate rows in the log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.labels import recode
from marketlens.functions.numbers import ratio
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_ntile
from marketlens.operators.sequences import with_lag
from marketlens.operators.summaries import global_aggregate, rate
from marketlens.purchases.log import PurchaseLog, Purchases, frequency_aggregates
from marketlens.purchases.terms import (
    MIN_REGULAR_PURCHASES,
    is_payer,
    purchased_on,
    user_timelines,
)
from marketlens.sources.scratch import materialize

# Frequency tiers by ntile, from the longest gaps between purchases to the shortest.
_TIERS = {1: "low", 2: "moderate", 3: "high"}
_NO_TIER = "none"


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return each dated purchase with the user's previous purchase date and the gap in days."""
    dated_df = purchases.filter(filled("user_id", "purchased_at")).select(
        "txn_id", "user_id", "purchased_at", purchased_on().alias("purchased_on")
    )
    return (
        with_lag(user_timelines(dated_df), "purchased_on", "previous_on")
        .drop("purchased_at")
        .withColumn("gap_days", datediff("purchased_on", "previous_on"))
    )


def compute_purchase_frequency(
    purchases: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `positive_purchases` and the mean `gap_days` across all rows, per user and `keys`."""
    return purchases.groupBy("user_id", *keys).agg(*frequency_aggregates())


def assign_buyer_tiers(
    players: DataFrame, purchases: Purchases, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Assign each regular buyer to one of three equal-sized tiers by mean purchase gap."""
    frequency_df = (
        PurchaseLog.of(purchases)
        .totals()
        .select("user_id", "positive_purchases", "gap_days")
    )
    regular_buyers_df = frequency_df.filter(col("positive_purchases") >= min_purchases)
    return _with_tier(
        materialize(
            players.select("user_id", "payer").join(regular_buyers_df, "user_id")
        ),
        [],
    )


def tier_summary(
    players: DataFrame, purchases: Purchases, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Return buyers, payers and mean gap per tier with at least one payer, shortest gap first."""
    return (
        assign_buyer_tiers(players, purchases, min_purchases)
        .groupBy("tier")
        .agg(
            count("*").alias("buyers"),
            count_if(is_payer()).alias("payers"),
            rate(is_payer(), 3).alias("payer_share"),
            ratio(F.sum("gap_days"), count("gap_days"))
            .cast("bigint")
            .alias("gap_days_avg"),
        )
        .filter(col("payers") > 0)
        .orderBy(asc_nulls_last("gap_days_avg"))
    )


def count_tier_transitions(
    players: DataFrame, purchases: DataFrame, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Count the players in each year-over-year tier transition."""
    year = col("year")
    dated_df = purchases.filter(filled("purchased_at")).withColumn(
        "year", F.year("purchased_at")
    )
    frequency_df = materialize(
        players.select("user_id", "payer").join(
            compute_purchase_frequency(dated_df, ["year"]), "user_id"
        )
    )
    tiers_df = _with_tier(
        frequency_df.filter(col("positive_purchases") >= min_purchases), ["year"]
    )
    first_year = global_aggregate(frequency_df, F.min(year))
    last_year = global_aggregate(frequency_df, F.max(year))

    def tier_at_offset(year_offset: int) -> Column:
        tier = F.max(when(year == col("from_year") + year_offset, col("tier")))
        return coalesce(tier, lit(_NO_TIER))

    # Each year's tier is the target of one transition and the source of the next.
    transitions_df = (
        tiers_df.withColumn("from_year", explode(array(year - 1, year)))
        .filter(col("from_year").between(first_year, last_year - 1))
        .groupBy("user_id", "payer", "from_year")
        .agg(tier_at_offset(0).alias("from_tier"), tier_at_offset(1).alias("to_tier"))
    )
    return transitions_df.groupBy("from_year", "from_tier", "to_tier").agg(
        count("*").alias("users"), count_if(is_payer()).alias("payers")
    )


def _with_tier(buyers_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ntile_df = with_ntile(
        build_ordered_groups(buyers_df, keys, [-col("gap_days"), "user_id"]),
        len(_TIERS),
    )
    return ntile_df.withColumn("tier", recode(col("tile"), _TIERS)).drop("tile")
