"""Running totals over the purchase stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    stddev_samp,
    when,
    window,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_start
from marketlens.functions.numbers import share
from marketlens.operators.joins import broadcast_if_small
from marketlens.purchases.amounts import amount_statistics
from marketlens.purchases.items import with_name_id
from marketlens.purchases.terms import (
    is_buyer_purchase,
    is_free,
    is_sale,
    sum_money,
    payer_group,
    purchased_on,
)
from marketlens.sources.scratch import materialize
from marketlens.sources.stored import KeyedTable, StoredTable
from marketlens.streaming.lookups import run_with_lookup
from marketlens.streaming.runner import (
    deduplicate_stream,
    run_stream,
    aggregate_with_new_flag,
)


def aggregate_daily_amounts(purchases: DataFrame, folder: str) -> DataFrame:
    """Compute amount statistics per day. Purchases with a null date form their own group."""
    daily_stats = purchases.groupBy(purchased_on().alias("purchased_on")).agg(
        count("*").alias("purchases"),
        count_if(col("amount").isNull()).alias("missing_amounts"),
        *amount_statistics(),
        stddev_samp("amount").alias("amount_sd"),
    )
    return _upsert_totals(daily_stats, ["purchased_on"], folder)


def detect_zero_amount_alerts(
    purchases: DataFrame, folder: str, min_zero_count: int = 3, one_in: int = 20
) -> DataFrame:
    """Compute the share of zero-amount purchases in 24-hour windows that slide every 6 hours.

    A window is flagged if it has at least `min_zero_count` such purchases and their share exceeds
    1 / `one_in`.
    """
    zero_count = col("zero_amounts")
    purchase_count = col("purchases")
    window_stats = (
        purchases.groupBy(window("purchased_at", "24 hours", "6 hours"))
        .agg(count("*").alias("purchases"), count_if(is_free()).alias("zero_amounts"))
        .select(
            col("window.start").alias("window_start"),
            purchase_count,
            zero_count,
            share(zero_count, purchase_count).alias("zero_share"),
            (
                (zero_count >= min_zero_count) & (zero_count * one_in > purchase_count)
            ).alias("alert"),
        )
    )
    return _upsert_totals(window_stats, ["window_start"], folder)


def aggregate_segment_spend(
    purchases: DataFrame, players: DataFrame, folder: str
) -> DataFrame:
    """Aggregate registered players' paid transactions and spend by month, segment and payer group.

    Streaming joins have no skew handling, so each batch is pre-aggregated per user before it is
    joined to the players and added to the published totals.
    """
    keys = ["month_start", "segment_id", "payer_group"]
    published = KeyedTable(
        purchases.sparkSession, f"{folder}/published", keys, buckets=1
    )

    def publish(batch: DataFrame, buyers: DataFrame, batch_id: int) -> None:
        by_user_month = batch.groupBy(
            "user_id", month_start(col("purchased_at")).alias("month_start")
        )
        user_totals = by_user_month.agg(
            count("*").alias("transactions"), sum_money("amount").alias("spend")
        )
        buyer_segments = buyers.select(
            "user_id", "segment_id", payer_group().alias("payer_group")
        )
        partial_totals = user_totals.join(buyer_segments, "user_id")
        if published.batches():
            partial_totals = partial_totals.unionByName(
                published.read(), allowMissingColumns=True
            )
        totals = partial_totals.groupBy(*keys).agg(
            F.sum("transactions").alias("transactions"),
            sum_money("spend").alias("spend"),
            bool_or(filled("user_id")).alias("changed"),
        )
        published.upsert(totals.filter("changed").drop("changed"), batch_id)

    paid = purchases.filter(is_buyer_purchase()).drop("item_id")
    run_with_lookup(
        deduplicate_stream(paid), paid.select("user_id"), players, publish, folder
    )
    return published.read()


def item_popularity(
    purchases: DataFrame, shop_items: DataFrame, folder: str
) -> DataFrame:
    """Rank item names by sales, with exact distinct buyer counts.

    Spark's state store holds the (`name_id`, `user_id`) pairs, and each batch looks up only the
    pairs it contains. Pairs are partially aggregated before the shuffle, and each pair seen for
    the first time increments the buyer count.
    """
    spark = purchases.sparkSession
    totals, ranking = (
        StoredTable(spark, f"{folder}/{name}") for name in ("totals", "published")
    )

    def publish(pair_counts: DataFrame, batch_id: int) -> None:
        updates = pair_counts.select(
            "name_id",
            when(~filled("user_id"), col("sales")).alias("sales"),
            (filled("user_id") & col("is_new")).cast("bigint").alias("buyers"),
        )
        by_name = (
            updates.union(totals.read()) if totals.batches() else updates
        ).groupBy("name_id")
        aggregates = F.max("sales").alias("sales"), F.sum("buyers").alias("buyers")
        totals.replace(by_name.agg(*aggregates), batch_id)
        ranking.replace(_rank_items(totals.read(), shop_items), batch_id)

    name_ids = materialize(with_name_id(shop_items).drop("item"))
    # The pair with a null user is a rollup row that counts all sales of the item name.
    user_id_with_rollup = explode(array_union(array("user_id"), array(lit(None))))
    sales = (
        purchases.filter(is_sale())
        .join(broadcast_if_small(name_ids, name_ids.count()), "item_id")
        .select("name_id", user_id_with_rollup.alias("user_id"))
    )
    run_stream(
        aggregate_with_new_flag(sales, sales.columns, count("*").alias("sales")),
        publish,
        folder,
    )
    return ranking.read()


def _rank_items(totals: DataFrame, shop_items: DataFrame) -> DataFrame:
    # These unpartitioned windows only process one row per item name in the shop's catalogue.
    total_sales = F.sum("sales").over(Window.partitionBy())
    rank = dense_rank().over(Window.orderBy(desc("sales"))).cast("bigint")
    return totals.join(
        shop_items.withColumnRenamed("item_id", "name_id"), "name_id"
    ).select(
        "item",
        "sales",
        "buyers",
        share(col("sales"), total_sales).alias("sales_share"),
        rank.alias("sales_rank"),
    )


def _upsert_totals(totals: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    published = KeyedTable(totals.sparkSession, f"{folder}/published", keys, buckets=1)
    run_stream(totals, published.upsert, folder)
    return published.read()
