"""Report registry for building individual reports by name."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from marketlens.listings import queries as market
from marketlens.listings.sample import DEFAULT_RULES, SampleRules
from marketlens.plans.thresholds import Thresholds
from marketlens.purchases import queries as game
from marketlens.quality.controls import compute_control_totals
from marketlens.sources.steps import SharedSteps

MARKET_REPORTS = {
    "listing_duration_profile": market.listing_duration_profile,
    "listing_seasonality": market.listing_seasonality,
    "listing_city_scorecard": market.listing_city_scorecard,
    "listing_city_variation": market.listing_city_variation,
}
GAME_REPORTS = {
    "payer_share": game.payer_share,
    "payer_share_by_segment": game.payer_share_by_segment,
    "purchase_amount_summary": game.purchase_amount_summary,
    "purchase_anomaly_counts": game.purchase_anomaly_counts,
    "purchase_zero_share": game.purchase_zero_share,
    "payer_activity": game.payer_activity,
    "item_popularity": game.item_popularity,
    "segment_activity": game.segment_activity,
    "purchase_frequency_tiers": game.purchase_frequency_tiers,
}
REPORTS = MARKET_REPORTS | GAME_REPORTS


def requested_report(
    spark: SparkSession,
    source: str,
    report: str,
    thresholds: Thresholds,
    rules: SampleRules = DEFAULT_RULES,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Build the named report from `REPORTS`, using only the tables and thresholds it needs."""
    if report not in REPORTS:
        raise ValueError(
            f"There is no report {report}. Ask for one of: {', '.join(REPORTS)}"
        )
    available_kwargs = {
        "rules": thresholds.applied_to(rules),
        "years": thresholds.years,
        "town_share": thresholds.town_share,
        "min_purchases": thresholds.min_purchases,
        "steps": steps,
    }
    accepted_params = (
        available_kwargs.keys() & inspect.signature(REPORTS[report]).parameters
    )
    return REPORTS[report](
        spark, source, **{name: available_kwargs[name] for name in accepted_params}
    )


def published_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Return the control totals of all reports published in a catalog schema."""
    table_names = {report: f"{schema}.{report}" for report in REPORTS}
    table_exists = spark.catalog.tableExists
    tables = {
        report: spark.table(name)
        for report, name in table_names.items()
        if table_exists(name)
    }
    if not tables:
        raise ValueError(f"No report is published in the schema {schema}")
    return compute_control_totals(tables)
