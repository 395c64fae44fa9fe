"""Forecast each buyer's future purchases and spend.

The baseline extrapolates a buyer's own purchase frequency, basket size and amount, each shrunk
towards the population average when their history is short. Churn is not observed directly, so it
is inferred from a period of inactivity that would be unlikely at the buyer's frequency. The
adjustment for such inactivity is calibrated by backtesting the same forecast at earlier cutoffs,
whose outcomes are known.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    exp,
    explode,
    floor,
    lit,
    ln,
    log2,
    when,
    zeroifnull,
)

from marketlens.functions.numbers import share
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import get_buyer_transactions, sum_money, purchased_on
from marketlens.sources.scratch import materialize, scratch_tables

# Number of earlier cutoffs to backtest at, spaced one horizon apart.
_NUM_BACKTESTS = 3
# Weights of the population priors: in shopping days for purchase frequency, and in observations
# for basket size and amount.
_PRIOR_DAYS = 2
_PRIOR_OBSERVATIONS = 20
_BUCKETS_PER_DOUBLING = 2


def forecast_spend(purchases: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Return each buyer's actual and expected paid transactions and spend after a cutoff.

    The cutoff is `horizon_days` before the last purchase. Only users who had bought by then are
    included, and no estimate uses later data.
    """
    histories = _build_backtest_histories(purchases, horizon_days)
    backtest_no = col("rehearsal")
    mean_gap_days, mean_basket_size, mean_amount = (
        histories.filter(backtest_no == 0)
        .agg(
            share(F.sum("active_span"), F.sum(col("days") - 1)),
            share(F.sum("purchases"), F.sum("days")),
            share(F.sum("spend"), F.sum("purchases")),
        )
        .first()
    )
    repeat_days = col("days") - 1 + _PRIOR_DAYS
    prior_span = _PRIOR_DAYS * (mean_gap_days or horizon_days)
    tenure, active_span = (col(span) + prior_span for span in ("tenure", "active_span"))
    basket_size = _shrink_to_prior(mean_basket_size, "purchases", "days")
    # Negative log-probability that an active buyer goes this long without a purchase.
    surprisal = repeat_days * ln(tenure / active_span)
    baselines = histories.withColumns(
        {
            "at_own_pace": horizon_days * repeat_days / tenure * basket_size,
            "silence": floor(log2(1 + surprisal) * _BUCKETS_PER_DOUBLING),
        }
    )
    # The date range bounds the surprisal, so there are at most a few dozen buckets.
    backtest_totals = (
        baselines.filter(backtest_no > 0)
        .groupBy("silence")
        .agg(
            F.sum("actual_purchases").alias("came"),
            F.sum("at_own_pace").alias("awaited"),
        )
    )
    # Inactivity buckets not seen in the backtests fall back to that probability itself.
    calibration_factor = (zeroifnull("came") + exp(-surprisal)) / (
        zeroifnull("awaited") + 1
    )
    expected_purchases = col("at_own_pace") * calibration_factor
    return (
        baselines.filter(backtest_no == 0)
        .join(broadcast(backtest_totals), "silence", "left")
        .select(
            "user_id",
            "actual_purchases",
            "actual_spend",
            expected_purchases.alias("expected_purchases"),
            (
                expected_purchases * _shrink_to_prior(mean_amount, "spend", "purchases")
            ).alias("expected_spend"),
        )
    )


def _shrink_to_prior(
    prior_mean: float | None, total_col: str, count_col: str
) -> Column:
    prior_total = _PRIOR_OBSERVATIONS * (prior_mean or 0)
    return (col(total_col).cast("double") + prior_total) / (
        col(count_col) + _PRIOR_OBSERVATIONS
    )


def _build_backtest_histories(purchases: DataFrame, horizon_days: int) -> DataFrame:
    """Aggregate history and outcomes per user and backtest (`rehearsal` 0 is the real forecast)."""
    with scratch_tables() as store:
        daily_totals = store(
            get_buyer_transactions(purchases.drop("item_id"))
            .groupBy("user_id", purchased_on().alias("day"))
            .agg(count("*").alias("purchases"), sum_money("amount").alias("spend"))
        )
        days_ago = datediff(global_aggregate(daily_totals, F.max("day")), "day")
        age = col("age")
        observed_age = when(age >= 0, age)

        def sum_totals_where(condition: Column, prefix: str = "") -> list[Column]:
            purchase_count = when(condition, col("purchases")).otherwise(0)
            spend = when(condition, col("spend")).otherwise(0)
            return [
                F.sum(purchase_count).alias(f"{prefix}purchases"),
                sum_money(spend).alias(f"{prefix}spend"),
            ]

        return materialize(
            daily_totals.withColumn(
                "rehearsal", explode(lit(list(range(_NUM_BACKTESTS + 1))))
            )
            .withColumn("age", days_ago - (col("rehearsal") + 1) * horizon_days)
            .filter(age >= -horizon_days)
            .groupBy("user_id", "rehearsal")
            .agg(
                count(observed_age).alias("days"),
                F.max(observed_age).alias("tenure"),
                (F.max(observed_age) - F.min(observed_age)).alias("active_span"),
                *sum_totals_where(age >= 0),
                *sum_totals_where(age < 0, "actual_"),
            )
            .filter(col("days") > 0)
        )
