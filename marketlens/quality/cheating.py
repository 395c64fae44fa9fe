"""Classify accounts by type of cheating, as an initial triage for moderators.

Cheaters buy normally most of the time, so averages hide them. Instead, each type of cheating is
detected at the transaction level, and accounts are scored on their counts of flagged transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    greatest,
    hour,
    lit,
    sqrt,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import share
from marketlens.operators.distributions import discrete
from marketlens.operators.joins import lookup_join
from marketlens.operators.selection import around_percentiles
from marketlens.operators.sequences import with_lags
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import (
    is_free,
    is_paid,
    sum_money,
    paid_amount,
    purchased_on,
    transactions,
    user_timelines,
)
from marketlens.sources.scratch import Store, materialize, scratch_tables

# Maps each type of cheating to the column that counts its flagged transactions.
_EVIDENCE_COLUMNS = {
    "automated": "even_pauses",
    "free_abuse": "unearned",
    "amount_abuse": "mispriced",
}
# A gap between transactions is regular if it is within this fraction of the previous gap.
_PAUSE_TOLERANCE = 0.1
# A day is a giveaway if at least this share of its other accounts also have a free purchase.
_GIVEAWAY_SHARE = 0.1
# An amount is mispriced if it lies outside its item's quartiles by more than this factor.
_PRICE_FACTOR = 4


def classify_cheating(purchases: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Return each account's evidence counts, `score` and likely `kind` of cheating, or `cleared`.

    The score is the highest z-score among the evidence counts, relative to an average account with
    the same number of transactions. At or above `threshold`, that count determines the kind.
    """
    with scratch_tables() as store:
        account_days = aggregate_account_days(
            store(get_account_transactions(purchases)), store
        )
        accounts = materialize(count_evidence(account_days, store))
    signals = []
    for kind, count_col in _EVIDENCE_COLUMNS.items():
        baseline_rate = global_aggregate(
            accounts, avg(col(count_col) / col("transactions"))
        )
        z_score = poisson_z_score(count_col, baseline_rate)
        signals.append(struct(z_score.alias("score"), lit(kind).alias("kind")))
    top_signal = greatest(*signals)
    kind = when(top_signal["score"] >= threshold, top_signal["kind"]).otherwise(
        "cleared"
    )
    return accounts.withColumns({"score": top_signal["score"], "kind": kind})


def poisson_z_score(count: str, baseline_rate: Column | float | None) -> Column:
    """Return a count's z-score. The square root of a Poisson count has standard deviation ~1/2."""
    return 2 * (sqrt(count) - sqrt(col("transactions") * baseline_rate))


def get_account_transactions(purchases: DataFrame) -> DataFrame:
    """Return the deduplicated transactions that have a non-null `user_id`."""
    return transactions(purchases.filter(filled("user_id")))


def aggregate_account_days(rows: DataFrame, store: Store) -> DataFrame:
    """Aggregate materialized transactions by account and `day`, in one ordered pass per account."""
    paid_transactions = rows.filter(is_paid() & filled("item_id"))
    quartile_rows = around_percentiles(
        paid_transactions, ["item_id"], ["amount"], [0.25, 0.75]
    )
    low = discrete("amount", 0.25) / _PRICE_FACTOR
    high = discrete("amount", 0.75) * _PRICE_FACTOR
    price_bounds = store(
        quartile_rows.groupBy("item_id").agg(low.alias("low"), high.alias("high"))
    )
    lagged = with_lags(
        user_timelines(rows), "purchased_at", ["previous_at", "earlier_at"]
    )
    gap_ms = timestamp_diff("millisecond", "previous_at", "purchased_at")
    previous_gap_ms = timestamp_diff("millisecond", "earlier_at", "previous_at")

    is_regular_gap = F.abs(share(gap_ms, previous_gap_ms) - 1) <= _PAUSE_TOLERANCE
    is_within_bounds = col("amount").between(col("low"), col("high"))
    hour_bit = call_function("shiftleft", lit(1), hour("purchased_at"))
    return store(
        lookup_join(lagged, price_bounds, ["item_id"])
        .groupBy("user_id", purchased_on().alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            count_if(is_paid()).alias("paid"),
            count_if(is_free()).alias("zero_amounts"),
            count_if(col("amount") < 0).alias("negative_amounts"),
            count_if(is_regular_gap).alias("even_pauses"),
            count_if(is_paid() & ~is_within_bounds).alias("mispriced"),
            sum_money(paid_amount()).alias("spend"),
            bit_count(bit_or(hour_bit)).alias("hours"),
        )
    )


def count_evidence(account_days: DataFrame, store: Store) -> DataFrame:
    """Count each account's transactions, in total and flagged for each type of cheating."""
    free_account_count = count_if(col("zero_amounts") > 0)
    others_free_share = zeroifnull(share(free_account_count - 1, F.count("*") - 1))
    giveaway_flags = store(
        account_days.filter(filled("day"))
        .groupBy("day")
        .agg((others_free_share >= _GIVEAWAY_SHARE).alias("is_giveaway"))
    )
    unearned_count = when(~col("is_giveaway"), col("zero_amounts")).otherwise(0)
    return (
        lookup_join(account_days, giveaway_flags, ["day"])
        .groupBy("user_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("even_pauses").alias("even_pauses"),
            F.sum(unearned_count).alias("unearned"),
            F.sum("mispriced").alias("mispriced"),
        )
    )
