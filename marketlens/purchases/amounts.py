"""Distribution statistics and anomaly checks for purchase amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    grouping,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import any_of, filled
from marketlens.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, denoise, share
from marketlens.operators import distributions as dist
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_ntile
from marketlens.operators.selection import select_percentile_counts
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.log import PurchaseLog, Purchases
from marketlens.purchases.terms import is_free, is_paid, mean_amount, sum_money
from marketlens.sources.scratch import materialize

_MOMENTS = ("avg", "sd")


def amount_summary(purchases: Purchases) -> DataFrame:
    """Return one row with the count, sum, range, mean, exact median and stddev of all amounts."""
    counts_df, observed_metrics = PurchaseLog.of(purchases).amounts()
    total = dist.value_sum("amount", MONEY_TYPE)
    mean = share(total, dist.measured("amount"))
    stddev = dist.deviation(
        "amount", centre=lit(observed_metrics["mean"]).cast(MONEY_TOTAL_TYPE)
    )
    median = global_aggregate(
        select_percentile_counts(counts_df, [], [0.5]), dist.interpolated("amount", 0.5)
    )
    return counts_df.agg(
        zeroifnull(F.sum("purchases")).alias("purchases"),
        total.cast(MONEY_TOTAL_TYPE).alias("amount_sum"),
        F.min("value").alias("amount_min"),
        F.max("value").alias("amount_max"),
        mean.alias("amount_avg"),
        F.round(median, 2).cast(MONEY_TYPE).alias("amount_median"),
        F.round(denoise(stddev), 2).alias("amount_sd"),
    )


def amount_statistics() -> list[Column]:
    """Return aggregate expressions for the exact sum, min, max and unrounded mean of `amount`."""
    return [
        sum_money("amount").alias("amount_sum"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        mean_amount().alias("amount_avg"),
    ]


def anomaly_counts(purchases: Purchases) -> DataFrame:
    """Return two rows, counting purchases with a `zero` amount and with a `missing` amount."""
    counts_df = PurchaseLog.of(purchases).tallies()
    return counts_df.unpivot([], ["zero", "missing"], "anomaly", "purchases")


def find_anomalies(purchases: DataFrame) -> DataFrame:
    """Return purchases that fail basic data quality checks, with one row per failed check."""
    checks = _anomaly_conditions()
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return (
        purchases.filter(any_of(checks.values()))
        .select(explode(failed_checks).alias("anomaly"), "*")
        .filter(filled("anomaly"))
    )


def zero_share(purchases: Purchases) -> DataFrame:
    """Return one row with the fraction of all purchases that have a zero amount."""
    counts_df = PurchaseLog.of(purchases).tallies()
    return counts_df.select(share(col("zero"), col("purchases")).alias("zero_share"))


def assign_amount_ntiles(purchases: DataFrame, num_tiles: int = 100) -> DataFrame:
    """Assign paid transactions to `num_tiles` equal-frequency buckets by descending amount."""
    paid_df = purchases.filter(is_paid()).select("txn_id", "amount")
    return with_ntile(
        build_ordered_groups(paid_df, [], [-col("amount"), "txn_id"], distinct=True),
        num_tiles,
    )


def amount_context(purchases: DataFrame) -> DataFrame:
    """Enrich each purchase with the mean amount for its item, its user and the whole log."""
    stats_df = materialize(
        purchases.groupingSets(
            [["user_id"], ["item_id"], []], "user_id", "item_id"
        ).agg(
            (grouping("user_id") == 0).alias("of_user"),
            (grouping("item_id") == 0).alias("of_item"),
            count("*").alias("rows"),
            count("amount").alias("amounts"),
            mean_amount().alias("avg"),
            stddev_samp("amount").alias("sd"),
        )
    )
    df = purchases.select("txn_id", "user_id", "item_id", "amount")
    for entity in ("item", "user"):
        join_key = f"{entity}_id"
        size_col = f"{entity}_rows"
        stat_cols = (
            col(name).alias(f"{entity}_{name}") for name in ("rows", "amounts", "avg")
        )
        df = lookup_join(
            df,
            stats_df.filter(f"of_{entity}").select(join_key, *stat_cols),
            [join_key],
            sizes=size_col,
        )
    overall_df = stats_df.filter(~col("of_user") & ~col("of_item"))
    overall_cols = (
        global_aggregate(overall_df, F.max(name)).alias(f"overall_{name}")
        for name in _MOMENTS
    )
    return df.select(
        "txn_id", "amount", "item_amounts", "item_avg", "user_avg", *overall_cols
    )


def _anomaly_conditions() -> dict[str, Column]:
    return {
        "zero": is_free(),
        "missing": col("amount").isNull(),
        "negative": col("amount") < 0,
        "undated": col("purchased_at").isNull(),
    }
