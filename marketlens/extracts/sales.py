"""Purchase extracts: row-level data and aggregates by item and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from marketlens.functions.dates import month_name, month_start
from marketlens.functions.numbers import whole_quotient
from marketlens.operators import distributions as dist
from marketlens.operators.distinct import count_distinct_by_group
from marketlens.operators.selection import around_percentiles
from marketlens.operators.summaries import (
    aggregate_groups,
    global_aggregate,
    rate,
    with_share_of_total,
)
from marketlens.purchases.amounts import amount_statistics
from marketlens.purchases.terms import (
    is_free,
    is_paid,
    is_sale,
    mean_amount,
    sum_money,
    paid_amount,
    purchased_on,
)
from marketlens.sources.tables import read_table


def paid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with a positive amount, the input to the spend reports."""
    return read_table(spark, data_dir, "purchases").filter(is_paid())


def counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that count towards popularity: those with a positive or null amount."""
    return read_table(spark, data_dir, "purchases").filter(is_sale())


def unpaid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with a zero amount, followed by those with a null amount."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.filter(is_free()).union(purchases.filter(col("amount").isNull()))


def above_average_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount exceeds the global mean."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.filter(col("amount") > global_aggregate(purchases, mean_amount()))


def purchases_in_plain_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast to string ids, integer amounts and dates for tools without long or decimal types."""
    return read_table(spark, data_dir, "purchases").select(
        col("txn_id").cast("string"),
        F.round("amount").cast("bigint").alias("whole_amount"),
        purchased_on().alias("purchased_on"),
    )


def amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, range and mean of all amounts, skipping the expensive exact median."""
    return read_table(spark, data_dir, "purchases").agg(*amount_statistics())


def item_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per shop item, including items that were never bought."""
    counts = read_table(spark, data_dir, "purchases").groupBy("item_id").count()
    items = read_table(spark, data_dir, "shop_items").join(counts, "item_id", "left")
    return items.select("item_id", "item", zeroifnull("count").alias("purchases"))


def item_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user and transaction counts per item."""
    distinct_cols = {"users": "user_id", "transactions": "txn_id"}
    return count_distinct_by_group(
        read_table(spark, data_dir, "purchases"), ["item_id"], distinct_cols
    )


def item_purchases_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean paid purchases per buyer, truncated to an integer."""
    purchases_per_buyer = whole_quotient(count("user_id"), count_distinct("user_id"))
    by_item = paid_purchases(spark, data_dir).groupBy("item_id")
    return by_item.agg(purchases_per_buyer.alias("purchases_per_buyer"))


def item_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's spend and share of total spend."""
    aggregations = {"spend": sum_money("amount")}
    item_spend = aggregate_groups(
        paid_purchases(spark, data_dir), ["item_id"], aggregations
    )
    return with_share_of_total(item_spend, "spend", "spend_share")


def item_usual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's modal paid amounts, including ties, as a proxy for its list price."""
    counts = dist.value_counts(paid_purchases(spark, data_dir), ["item_id"], ["amount"])
    return dist.filter_modes(counts, ["item_id"]).select(
        "item_id", col("value").alias("amount"), col("occurrences").alias("purchases")
    )


def daily_zero_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily purchase count and share of zero-amount purchases."""
    by_day = read_table(spark, data_dir, "purchases").groupBy(
        purchased_on().alias("purchased_on")
    )
    return by_day.agg(
        count("*").alias("purchases"), rate(is_free(), 3).alias("zero_share")
    )


def monthly_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact interpolated median amount per month."""
    purchases = read_table(spark, data_dir, "purchases")
    with_month = purchases.withColumn("month_start", month_start(col("purchased_at")))
    by_month = around_percentiles(
        with_month, ["month_start"], ["amount"], [0.5]
    ).groupBy("month_start")
    return by_month.agg(
        dist.interpolated("amount", 0.5).cast("double").alias("amount_median")
    )


def spend_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and spend per calendar month, aggregated across years."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.groupBy(month_name(purchased_on()).alias("month")).agg(
        count("*").alias("purchases"), sum_money(paid_amount()).alias("spend")
    )
