"""Model entry points. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.listings.sample import DEFAULT_RULES, Market, SampleRules, build_sample
from marketlens.models import buyers, recommendations, valuation
from marketlens.models.buyer_value import forecast_spend
from marketlens.models.forecast import forecast_listings
from marketlens.models.price_effects import estimate_price_effects
from marketlens.models.suspicion import compute_suspicion_scores
from marketlens.models.time_on_market import fit_duration_model
from marketlens.sources.tables import read_table, read_tables

_LISTING_TABLES = ["listings", "units"]


def season_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of season, year and city on the price per square metre."""
    return estimate_price_effects(**read_tables(spark, data_dir, _LISTING_TABLES))


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the asking prices of later listings from location, size and layout."""
    return valuation.predict_prices(**read_tables(spark, data_dir, _LISTING_TABLES))


def listing_quick_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a new listing is removed within 90 days."""
    return valuation.predict_quick_closes(
        **read_tables(spark, data_dir, _LISTING_TABLES)
    )


def time_on_market_factors(
    spark: SparkSession, data_dir: str, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the effects of price, size and region on time on market."""
    market = Market.read(spark, data_dir)
    return fit_duration_model(build_sample(market, rules), market.listings)


def city_listing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's published and removed listings for one year, alongside actuals."""
    return forecast_listings(**read_tables(spark, data_dir, _LISTING_TABLES))


def payer_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of being a payer from segment and purchase behaviour."""
    return buyers.predict_payer_propensity(
        **read_tables(spark, data_dir, ["players", "purchases"])
    )


def buyer_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the next 90 days."""
    return buyers.lapse_risk(read_table(spark, data_dir, "purchases"))


def buyer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each buyer's purchases and spend for 180 days, alongside actuals."""
    return forecast_spend(read_table(spark, data_dir, "purchases"))


def buyer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five groups by purchase frequency, amount and tenure."""
    return buyers.cluster_buyers(read_table(spark, data_dir, "purchases"))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items to each buyer that they have not purchased yet."""
    return recommendations.recommend_items(
        **read_tables(spark, data_dir, ["purchases", "shop_items"])
    )


def item_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over transitions between users' consecutive purchases."""
    return recommendations.compute_item_page_rank(
        read_table(spark, data_dir, "purchases")
    )


def suspicious_buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for automation or abuse based on purchase rate, free purchases and amounts."""
    return compute_suspicion_scores(
        **read_tables(spark, data_dir, ["purchases", "players"])
    )
