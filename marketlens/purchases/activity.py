"""Purchase activity over time: sessions, active buyers and cohort retention."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_index, month_start
from marketlens.functions.numbers import MONEY_TOTAL_TYPE, share
from marketlens.operators.sequences import with_run_ids
from marketlens.purchases.terms import (
    SESSION_GAP,
    get_buyer_transactions,
    sum_money,
    paid_amount,
    purchased_on,
    user_timelines,
)
from marketlens.sources.scratch import materialize


def sessionize(purchases: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each transaction's per-user session number, step number and running session spend."""
    dated_df = purchases.filter(filled("user_id", "purchased_at")).drop("item_id")
    sessions_df = with_run_ids(
        user_timelines(dated_df, distinct=True),
        value="purchased_at",
        breaks=lambda previous, current: current > previous + gap,
        name="session_no",
        totals={"step_no": lit(1), "session_spend": paid_amount()},
    )
    return sessions_df.select(
        "txn_id",
        "user_id",
        "session_no",
        "step_no",
        col("session_spend").cast(MONEY_TOTAL_TYPE),
    )


def count_active_buyers(
    purchases: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return daily spend and exact distinct buyer counts over trailing windows of `periods` days.

    On any day, a user is counted via their latest purchase date, which applies until their next
    one. Users with the same purchase date and gap to the next are pre-aggregated, so the exploded
    table scales with the calendar rather than with the number of users.
    """
    day = col("day")
    days_to_next = datediff(
        lead(day).over(Window.partitionBy("user_id").orderBy(day)), day
    )
    gap_totals_df = materialize(
        get_buyer_transactions(purchases)
        .groupBy("user_id", purchased_on().alias("day"))
        .agg(sum_money("amount").alias("spend"))
        .withColumn("wait", least(days_to_next, lit(max(periods))))
        .groupBy("day", "wait")
        .agg(count("*").alias("users"), sum_money("spend").alias("spend"))
    )
    date_spine_df = gap_totals_df.agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    ).select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    exploded_df = gap_totals_df.withColumn(
        "age", explode(sequence(lit(0), col("wait") - 1))
    )

    def trailing_sum(days: int, column: str) -> Column:
        return zeroifnull(F.sum(when(col("age") < days, col(column))))

    return (
        date_spine_df.select(date_add("first", "offset").alias("report_date"))
        .join(
            exploded_df.withColumn("report_date", date_add(day, "age")),
            "report_date",
            "left",
        )
        .groupBy("report_date")
        .agg(
            trailing_sum(1, "spend").cast(MONEY_TOTAL_TYPE).alias("spend"),
            *(trailing_sum(days, "users").alias(f"buyers_{days}d") for days in periods),
        )
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Return buyers, retention and spend for each first-purchase cohort in each active month."""
    user_months_df = (
        get_buyer_transactions(purchases)
        .groupBy("user_id", month_start(col("purchased_at")).alias("month"))
        .agg(sum_money("amount").alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = month_index(col("month")) - month_index(col("cohort"))
    cohort_months_df = user_months_df.groupBy(
        "cohort", months_since.alias("months_since")
    ).agg(count("*").alias("buyers"), sum_money("spend").alias("spend"))
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = first("buyers").over(cohort_window)
    return cohort_months_df.select(
        "cohort",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        share(col("buyers"), cohort_size).alias("retention"),
        "spend",
        F.sum("spend")
        .over(cohort_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("spend_to_date"),
    )
