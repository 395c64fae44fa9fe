"""Player extracts: attributes and purchase activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit, zeroifnull

from marketlens.functions.conditions import filled
from marketlens.operators.joins import lookup_join
from marketlens.operators.summaries import with_group_aggregates
from marketlens.purchases.frequency import compute_purchase_frequency
from marketlens.purchases.terms import (
    MIN_REGULAR_PURCHASES,
    is_buyer_purchase,
    is_paid,
    payer_group,
    purchased_on,
    aggregate_user_totals,
)
from marketlens.sources.tables import COLUMNS, read_table


def players_with_flag(spark: SparkSession, data_dir: str, flag: str = "1") -> DataFrame:
    """Return players whose payer flag matches `flag`, given as a string. Defaults to payers."""
    flag_value = lit(flag).cast(COLUMNS["players"]["payer"])
    return read_table(spark, data_dir, "players").filter(col("payer") == flag_value)


def player_payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's payer flag and the payer group label used in reports."""
    players = read_table(spark, data_dir, "players")
    return players.select("user_id", "payer", payer_group().alias("payer_group"))


def player_segment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player with their segment's user count and non-null payer flag count."""
    aggregations = {
        "segment_users": count("user_id"),
        "segment_flagged": count("payer"),
    }
    return with_group_aggregates(
        read_table(spark, data_dir, "players"), ["segment_id"], aggregations
    )


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per segment, including empty segments."""
    sizes = read_table(spark, data_dir, "players").groupBy("segment_id").count()
    return sizes.join(
        read_table(spark, data_dir, "segments"), "segment_id", "right"
    ).select("segment_id", "segment", zeroifnull("count").alias("users"))


def buying_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered players with at least one paid purchase."""
    buyers = (
        read_table(spark, data_dir, "purchases")
        .filter(is_paid())
        .select("user_id")
        .distinct()
    )
    return read_table(spark, data_dir, "players").join(buyers, "user_id", "left_semi")


def registered_buyer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid purchase count and spend per registered player, excluding non-buyers."""
    totals = aggregate_user_totals(
        read_table(spark, data_dir, "purchases").filter(is_paid())
    )
    players = read_table(spark, data_dir, "players")
    return players.join(totals, "user_id").select(
        "user_id", "payer", "purchases", "spend"
    )


def registered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered players' purchases, enriched with the player id, segment and payer flag."""
    players = read_table(spark, data_dir, "players").withColumn(
        "player_id", col("user_id")
    )
    return lookup_join(
        read_table(spark, data_dir, "purchases"), players, ["user_id"], "inner"
    ).select("txn_id", "user_id", "amount", "player_id", "segment_id", "payer")


def regular_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, registered or not, who meet the paid purchase threshold for regular buyers."""
    paid_purchases = read_table(spark, data_dir, "purchases").filter(
        is_paid() & filled("user_id")
    )
    counts = aggregate_user_totals(paid_purchases).select("user_id", "purchases")
    return counts.filter(col("purchases") >= MIN_REGULAR_PURCHASES)


def user_mean_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid purchase count and mean days between purchases per user, regular or not."""
    return compute_purchase_frequency(
        read_table(spark, data_dir, "purchases").filter(filled("user_id"))
    )


def buyer_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which each user made a paid purchase."""
    paid_purchases = read_table(spark, data_dir, "purchases").filter(
        is_buyer_purchase()
    )
    return paid_purchases.select(
        "user_id", purchased_on().alias("purchased_on")
    ).distinct()


def buyer_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first and last paid purchase dates and the days between them."""
    totals = aggregate_user_totals(
        read_table(spark, data_dir, "purchases").filter(is_buyer_purchase())
    )
    span_days = datediff("last_on", "first_on").alias("span_days")
    return totals.select("user_id", "first_on", "last_on", span_days)
