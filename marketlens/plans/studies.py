"""Study definitions and helpers to save or publish their reports."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.listings import durations, seasons, towns
from marketlens.listings.sample import DEFAULT_RULES, Market, SampleRules, build_sample
from marketlens.listings.terms import STUDY_YEARS, TOWN_SHARE
from marketlens.purchases import amounts, frequency, items, payers
from marketlens.purchases.log import SharedPurchaseLog
from marketlens.purchases.terms import MIN_REGULAR_PURCHASES
from marketlens.quality.controls import compute_control_totals
from marketlens.session import run_concurrently
from marketlens.sources.layouts import publish
from marketlens.sources.scratch import materialize
from marketlens.sources.stored import save

# Maps each report name to the function that builds it.
Study = Mapping[str, Callable[[], DataFrame]]


def build_listing_study(
    market: Market,
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
    town_share: float = TOWN_SHARE,
) -> Study:
    """Return builders for the four market reports, which share one cleaned sample."""
    sample = materialize(build_sample(market, rules).drop("listing_id"))
    return build_market_reports(sample, years, town_share)


def build_market_reports(
    sample: DataFrame, years: tuple[int, int], town_share: float
) -> Study:
    """Return builders for the four market reports over a materialized sample."""
    get_scorecard = cache(
        lambda: materialize(towns.build_city_scorecard(sample, town_share))
    )
    return {
        "listing_duration_profile": partial(durations.duration_profile, sample),
        "listing_seasonality": partial(seasons.seasonality, sample, years),
        "listing_city_scorecard": get_scorecard,
        "listing_city_variation": lambda: towns.compute_city_variation(get_scorecard()),
    }


def build_purchase_study(
    players: DataFrame,
    purchases: DataFrame,
    segments: DataFrame,
    shop_items: DataFrame,
    min_purchases: int = MIN_REGULAR_PURCHASES,
) -> Study:
    """Return builders for the nine game reports.

    Together they scan the log three times: by amount, user and item. A file-backed DataFrame
    keeps its initial file listing, so all reports see the same rows even if new files arrive.
    """
    purchase_log = SharedPurchaseLog(purchases)
    return {
        "payer_share": partial(payers.payer_share, players),
        "payer_share_by_segment": partial(
            payers.payer_share_by_segment, players, segments
        ),
        "purchase_amount_summary": partial(amounts.amount_summary, purchase_log),
        "purchase_anomaly_counts": partial(amounts.anomaly_counts, purchase_log),
        "purchase_zero_share": partial(amounts.zero_share, purchase_log),
        "payer_activity": partial(payers.payer_activity, players, purchase_log),
        "item_popularity": partial(items.popularity, shop_items, purchases, players),
        "segment_activity": partial(
            payers.segment_activity, players, purchase_log, segments
        ),
        "purchase_frequency_tiers": partial(
            frequency.tier_summary, players, purchase_log, min_purchases
        ),
    }


def run_study(spark: SparkSession, study: Study, output_dir: str) -> DataFrame:
    """Save each report by name under `output_dir` and return control totals of the saved data."""
    saved_reports = run_concurrently(
        spark, lambda name: save(study[name](), f"{output_dir}/{name}"), study
    )
    return compute_control_totals(saved_reports)


def publish_study(
    spark: SparkSession, study: Study, output_dir: str, schema: str
) -> DataFrame:
    """Like `run_study`, but also register each report as a table in the catalog `schema`."""
    tables = run_concurrently(
        spark, lambda name: publish(study[name](), output_dir, schema, name), study
    )
    return compute_control_totals(tables)
