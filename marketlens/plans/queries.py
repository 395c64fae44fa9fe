"""Entry points for the studies. Each saves its reports to `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.listings.sample import DEFAULT_RULES, Market, SampleRules
from marketlens.listings.terms import STUDY_YEARS, TOWN_SHARE
from marketlens.plans.requests import MARKET_REPORTS, requested_report
from marketlens.plans.studies import (
    build_listing_study,
    publish_study,
    build_purchase_study,
    run_study,
)
from marketlens.plans.sweep import sweep
from marketlens.plans.thresholds import Thresholds
from marketlens.purchases.terms import MIN_REGULAR_PURCHASES
from marketlens.quality.controls import compute_control_totals
from marketlens.sources.layouts import publish
from marketlens.sources.scratch import resolve_job_folder
from marketlens.sources.steps import SharedSteps
from marketlens.sources.tables import GAME_TABLES, catalog_source, read_tables


def listing_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
    town_share: float = TOWN_SHARE,
) -> DataFrame:
    """Save the four reports of the property market study and return their control totals."""
    study = build_listing_study(Market.read(spark, data_dir), rules, years, town_share)
    return run_study(spark, study, resolve_job_folder(spark, output_dir))


def purchase_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_purchases: int = MIN_REGULAR_PURCHASES,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Save the nine reports of the game economy study and return their control totals.

    If `years` is given, only purchases dated within that range are included.
    """
    tables = read_tables(spark, data_dir, GAME_TABLES, years)
    study = build_purchase_study(**tables, min_purchases=min_purchases)
    return run_study(spark, study, resolve_job_folder(spark, output_dir))


def catalog_studies(
    spark: SparkSession,
    output_dir: str,
    adverts_schema: str = "adverts",
    game_schema: str = "game",
    output_schema: str = "reports",
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
    town_share: float = TOWN_SHARE,
    min_purchases: int = MIN_REGULAR_PURCHASES,
) -> DataFrame:
    """Run both studies on catalog tables and publish the reports to the catalog.

    Keys may be integers or strings. No data directory is read; `output_dir` stores the files
    backing the published tables.
    """
    thresholds = Thresholds(years, rules.unit_prices, town_share, min_purchases)
    market = Market.read(spark, catalog_source(adverts_schema))
    game_tables = read_tables(spark, catalog_source(game_schema), GAME_TABLES)
    studies = {
        **build_listing_study(market, rules, thresholds.years, thresholds.town_share),
        **build_purchase_study(**game_tables, min_purchases=thresholds.min_purchases),
    }
    return publish_study(spark, studies, output_dir, output_schema)


def catalog_report(
    spark: SparkSession,
    output_dir: str,
    report: str,
    adverts_schema: str = "adverts",
    game_schema: str = "game",
    output_schema: str = "reports",
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
    town_share: float = TOWN_SHARE,
    min_purchases: int = MIN_REGULAR_PURCHASES,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Publish a single report from catalog tables and return its control totals.

    Only the report's input tables need to exist, and other published reports are unchanged. An
    unknown report or invalid threshold raises `ValueError` before anything is written.
    Calls that share `steps` compute the market sample and per-user totals only once.
    """
    thresholds = Thresholds(years, rules.unit_prices, town_share, min_purchases)
    source = catalog_source(adverts_schema if report in MARKET_REPORTS else game_schema)
    report_df = requested_report(spark, source, report, thresholds, rules, steps)
    return compute_control_totals(
        {report: publish(report_df, output_dir, output_schema, report)}
    )


def study_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = (2016, 2017),
    unit_prices: tuple[int, int] = (40_000, 200_000),
    town_share: float = 0.25,
    min_purchases: int = 10,
    rules: SampleRules = DEFAULT_RULES,
) -> DataFrame:
    """Rerun the studies, varying four thresholds one at a time, and compare control totals."""
    scenarios = {
        "years": Thresholds(years=years),
        "prices": Thresholds(unit_prices=unit_prices),
        "towns": Thresholds(town_share=town_share),
        "regulars": Thresholds(min_purchases=min_purchases),
    }
    players, purchases = read_tables(spark, data_dir, ["players", "purchases"]).values()
    market = Market.read(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    return sweep(market, players, purchases, scenarios, job_dir, rules)
