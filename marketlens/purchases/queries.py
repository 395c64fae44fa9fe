"""Entry points for the game economy reports. Each reads its tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.purchases import (
    activity,
    amounts,
    buyers,
    frequency,
    items,
    payers,
    spend,
)
from marketlens.purchases.log import Purchases, CachedPurchaseLog
from marketlens.purchases.terms import MIN_REGULAR_PURCHASES
from marketlens.sources.scratch import resolve_job_folder
from marketlens.sources.steps import SharedSteps
from marketlens.sources.stored import save
from marketlens.sources.tables import read_table, read_tables


def payer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of registered players who pay."""
    return payers.payer_share(read_table(spark, data_dir, "players"))


def payer_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of paying players in each character segment."""
    return payers.payer_share_by_segment(
        **read_tables(spark, data_dir, ["players", "segments"])
    )


def payer_activity(
    spark: SparkSession, data_dir: str, steps: SharedSteps | None = None
) -> DataFrame:
    """Compare paying and non-paying buyers by count, purchases and spend."""
    return payers.payer_activity(
        **_load_purchase_tables(spark, data_dir, ["players"], steps)
    )


def segment_activity(
    spark: SparkSession, data_dir: str, steps: SharedSteps | None = None
) -> DataFrame:
    """Return each segment's player, buyer and paying buyer funnel, with spend per buyer."""
    return payers.segment_activity(
        **_load_purchase_tables(spark, data_dir, ["players", "segments"], steps)
    )


def segment_payer_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each segment's payer share differs significantly from the rest."""
    return payers.segment_payer_test(
        **read_tables(spark, data_dir, ["players", "segments"])
    )


def payer_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether paying buyers buy and spend more than other buyers, overall and per segment."""
    return payers.payer_difference_test(
        **read_tables(spark, data_dir, ["players", "purchases"])
    )


def purchase_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, range, mean, exact median and standard deviation of all amounts."""
    return amounts.amount_summary(read_table(spark, data_dir, "purchases"))


def purchase_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases with a zero amount and those with a null amount."""
    return amounts.anomaly_counts(read_table(spark, data_dir, "purchases"))


def purchase_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase and anomaly: zero, null or negative amount, or null timestamp."""
    return amounts.find_anomalies(read_table(spark, data_dir, "purchases"))


def purchase_zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of purchases with a zero amount."""
    return amounts.zero_share(read_table(spark, data_dir, "purchases"))


def purchase_amount_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paid transaction to one of 100 equal-sized buckets (ntiles) by amount."""
    return amounts.assign_amount_ntiles(read_table(spark, data_dir, "purchases"))


def purchase_amount_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the typical amount for its item, its user and the whole log."""
    return amounts.amount_context(read_table(spark, data_dir, "purchases"))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by sales, with their shares of all sales and of all players."""
    return items.popularity(
        **read_tables(spark, data_dir, ["shop_items", "purchases", "players"])
    )


def player_item_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of user and purchased item."""
    return items.get_user_item_pairs(
        **read_tables(spark, data_dir, ["purchases", "shop_items"])
    )


def item_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and quartiles of the amounts paid for each item."""
    return items.compute_amount_percentiles(read_table(spark, data_dir, "purchases"))


def item_amount_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each item has a zero amount, and how much its amounts vary."""
    return items.compute_amount_variation(read_table(spark, data_dir, "purchases"))


def item_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items bought by the same users, for bundles and offers."""
    return items.find_affinity_pairs(read_table(spark, data_dir, "purchases"))


def segment_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by reach in each character segment."""
    tables = read_tables(
        spark, data_dir, ["purchases", "players", "segments", "shop_items"]
    )
    return items.segment_top_items(**tables)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the days since the same user's previous purchase."""
    return frequency.purchase_gaps(read_table(spark, data_dir, "purchases"))


def buyer_frequency_tier(
    spark: SparkSession, data_dir: str, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Return each regular buyer's mean days between purchases and frequency tier."""
    tables = read_tables(spark, data_dir, ["players", "purchases"])
    return frequency.assign_buyer_tiers(**tables, min_purchases=min_purchases)


def purchase_frequency_tiers(
    spark: SparkSession,
    data_dir: str,
    min_purchases: int = MIN_REGULAR_PURCHASES,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Return the payer share in each frequency tier of regular buyers."""
    tables = _load_purchase_tables(spark, data_dir, ["players"], steps)
    return frequency.tier_summary(**tables, min_purchases=min_purchases)


def frequency_tier_moves(
    spark: SparkSession, data_dir: str, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Count the year-over-year transitions of regular buyers between frequency tiers."""
    tables = read_tables(spark, data_dir, ["players", "purchases"])
    return frequency.count_tier_transitions(**tables, min_purchases=min_purchases)


def player_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered player's purchase counts, spend, and first and last purchase."""
    tables = read_tables(spark, data_dir, ["players", "segments", "purchases"])
    return buyers.summarise_players(**tables)


def buyer_spend_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spend and by transactions, with their share of total spend."""
    return buyers.rank_buyers_by_spend(read_table(spark, data_dir, "purchases"))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(read_table(spark, data_dir, "purchases"))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each year's spend comes from the top spenders."""
    return buyers.spend_concentration(read_table(spark, data_dir, "purchases"))


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its session, its position in it and the cumulative spend."""
    return activity.sessionize(read_table(spark, data_dir, "purchases"))


def daily_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend and exact distinct buyer counts over rolling 1, 7 and 30-day windows."""
    return activity.count_active_buyers(read_table(spark, data_dir, "purchases"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new buyers."""
    return activity.compute_cohort_retention(read_table(spark, data_dir, "purchases"))


def monthly_spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly spend changes by new, returning, growing, shrinking and lapsed buyers."""
    return spend.build_monthly_spend_bridge(read_table(spark, data_dir, "purchases"))


def purchase_sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of sales and buyers by month, segment, payer group and item."""
    cube = spend.build_sales_cube(
        **read_tables(spark, data_dir, ["purchases", "players"])
    )
    return save(cube, resolve_job_folder(spark, output_dir))


def _load_purchase_tables(
    spark: SparkSession,
    data_dir: str,
    extra_tables: list[str],
    steps: SharedSteps | None,
) -> dict[str, Purchases]:
    """Read purchases and `extra_tables` by name. With `steps`, wrap purchases in a cached log."""
    tables = read_tables(spark, data_dir, [*extra_tables, "purchases"])
    return (
        tables | {"purchases": CachedPurchaseLog(tables["purchases"], steps)}
        if steps
        else tables
    )
