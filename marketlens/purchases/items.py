"""Item metrics: popularity, amount distributions, affinity and top items per segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, when

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import ratio, share
from marketlens.operators import distributions as dist
from marketlens.operators.overlaps import compute_set_overlaps
from marketlens.operators.ranking import top_per_group
from marketlens.operators.selection import around_percentiles
from marketlens.operators.summaries import (
    global_aggregate,
    rate,
    rounded_stddev,
    coefficient_of_variation,
)
from marketlens.purchases.terms import (
    is_free,
    is_paid,
    is_sale,
    sum_money,
    transactions,
)

_DISCRETE_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


def popularity(
    shop_items: DataFrame, purchases: DataFrame, players: DataFrame
) -> DataFrame:
    """Return sales and buyers per item name, with their shares of all sales and all players.

    Rows are sorted by descending sales. Items that were never purchased are included with 0.
    Items purchased only for zero or negative amounts are excluded.
    """
    # Only the item IDs of non-sale purchases are needed, so those rows collapse to one per ID.
    name_totals_df = (
        purchases.join(with_name_id(shop_items), "item_id")
        .groupBy(
            "name_id",
            when(is_sale(), col("user_id")).alias("buyer"),
            when(~is_sale(), col("item_id")).alias("unsold_id"),
        )
        .agg(count_if(is_sale()).alias("sales"))
        .groupBy("name_id")
        .agg(
            F.sum("sales").alias("sales"),
            count("buyer").alias("buyers"),
            count("unsold_id").alias("unsold_ids"),
        )
    )
    item_names_df = shop_items.groupBy("item").agg(
        F.min("item_id").alias("name_id"), count("*").alias("ids")
    )
    sales, buyers = col("sales"), col("buyers")
    # This unpartitioned window only processes one row per item name in the shop's catalogue.
    sales_share = share(sales, F.sum(sales).over(Window.partitionBy())).alias(
        "sales_share"
    )
    buyer_share = share(buyers, global_aggregate(players, count("*"))).alias(
        "buyer_share"
    )
    return (
        item_names_df.join(name_totals_df, "name_id", "left")
        .fillna(0, ["sales", "buyers", "unsold_ids"])
        .filter((sales > 0) | (col("unsold_ids") < col("ids")))
        .select("item", sales, sales_share, buyers, buyer_share)
        .orderBy(desc("sales"))
    )


def with_name_id(shop_items: DataFrame) -> DataFrame:
    """Add `name_id`, the lowest `item_id` per item name, to avoid shuffling the name strings."""
    return shop_items.withColumn(
        "name_id", F.min("item_id").over(Window.partitionBy("item"))
    )


def get_user_item_pairs(purchases: DataFrame, shop_items: DataFrame) -> DataFrame:
    """Return the distinct (user, item name) pairs with at least one sale."""
    sales_df = purchases.filter(is_sale() & filled("user_id")).join(
        with_name_id(shop_items), "item_id"
    )
    pairs_df = sales_df.select("user_id", col("name_id").alias("item_id")).distinct()
    return pairs_df.join(shop_items, "item_id").select("user_id", "item")


def compute_amount_percentiles(purchases: DataFrame) -> DataFrame:
    """Return exact discrete percentiles and interpolated quartiles of the amounts per item."""
    fractions = [*_DISCRETE_PERCENTILES.values(), *_QUARTILES.values()]
    priced_df = purchases.filter(filled("amount"))
    amounts_df = around_percentiles(priced_df, ["item_id"], ["amount"], fractions)
    return amounts_df.groupBy("item_id").agg(
        F.max("total").alias("amounts"),
        *(
            dist.discrete("amount", fraction).alias(name)
            for name, fraction in _DISCRETE_PERCENTILES.items()
        ),
        *(
            dist.interpolated("amount", fraction).cast("double").alias(name)
            for name, fraction in _QUARTILES.items()
        ),
    )


def compute_amount_variation(purchases: DataFrame) -> DataFrame:
    """Return each item's zero-amount share, mean amount, stddev and coefficient of variation."""
    mean = ratio(F.sum("amount"), count("amount"), 2)
    return purchases.groupBy("item_id").agg(
        count("*").alias("purchases"),
        rate(is_free(), 3).alias("zero_share"),
        mean.cast("double").alias("amount_avg"),
        rounded_stddev("amount", 2).alias("amount_sd"),
        coefficient_of_variation("amount", mean, digits=2).alias("cv_pct"),
    )


def find_affinity_pairs(purchases: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return item pairs sharing at least `min_shared` buyers, with Jaccard similarity and lift."""
    paid_df = purchases.filter(is_paid() & filled("user_id", "item_id"))
    shared_buyers = col("shared")
    size_a = col("size_a")
    size_b = col("size_b")
    return compute_set_overlaps(paid_df, "item_id", "user_id", min_shared).select(
        col("set_a").alias("item_a"),
        col("set_b").alias("item_b"),
        shared_buyers.alias("shared_buyers"),
        share(shared_buyers, size_a + size_b - shared_buyers).alias("jaccard"),
        (share(shared_buyers, size_a) * share(col("members"), size_b)).alias("lift"),
    )


def segment_top_items(
    purchases: DataFrame,
    players: DataFrame,
    segments: DataFrame,
    shop_items: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each segment's top items by buyer count, with the share of its players who bought."""
    user_items_df = (
        transactions(purchases.filter(is_paid() & filled("user_id", "item_id")))
        .groupBy("user_id", "item_id")
        .agg(sum_money("amount").alias("spend"))
    )
    segment_items_df = (
        user_items_df.join(players, "user_id")
        .groupBy("segment_id", "item_id")
        .agg(count("*").alias("buyers"), sum_money("spend").alias("spend"))
        .join(shop_items, "item_id")
    )
    segment_sizes_df = (
        players.groupBy("segment_id").count().join(segments, "segment_id", "left_semi")
    )
    sort_order = [desc("buyers"), desc("spend"), asc("item_id")]
    return (
        top_per_group(segment_items_df, ["segment_id"], sort_order, limit)
        .join(segment_sizes_df, "segment_id")
        .withColumn("reach", share(col("buyers"), col("count")))
        .select("segment_id", "place", "item_id", "item", "buyers", "spend", "reach")
    )
