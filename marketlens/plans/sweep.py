"""Sensitivity analysis of study results across threshold scenarios."""

import json
from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketlens.listings.sample import DEFAULT_RULES, Market, SampleRules, build_sample
from marketlens.plans.studies import Study, build_market_reports
from marketlens.plans.thresholds import Thresholds
from marketlens.purchases.frequency import tier_summary
from marketlens.quality.controls import compute_control_totals
from marketlens.session import run_concurrently
from marketlens.sources.scratch import scratch_tables
from marketlens.sources.stored import save

_BASELINE = "default"
# The thresholds each report depends on. Scenarios with matching values share one computation.
_REPORT_DEPENDENCIES = {
    "listing_duration_profile": ["unit_prices"],
    "listing_seasonality": ["unit_prices", "years"],
    "listing_city_scorecard": ["unit_prices", "town_share"],
    "listing_city_variation": ["unit_prices", "town_share"],
    "purchase_frequency_tiers": ["min_purchases"],
}


def sweep(
    market: Market,
    players: DataFrame,
    purchases: DataFrame,
    scenarios: Mapping[str, Thresholds],
    output_dir: str,
    rules: SampleRules = DEFAULT_RULES,
) -> DataFrame:
    """Save the reports and `settings` for each scenario and the baseline, and compare totals.

    Each saved report also includes its settings as a column, so the two cannot get out of sync.
    """
    spark, scenarios = players.sparkSession, {**scenarios, _BASELINE: Thresholds()}
    with scratch_tables() as write_scratch:

        @cache
        def get_sample(*unit_prices: int) -> DataFrame:
            return write_scratch(
                build_sample(market, replace(rules, unit_prices=unit_prices))
            )

        def build_study(thresholds: Thresholds) -> Study:
            build_tiers = partial(
                tier_summary, players, purchases, thresholds.min_purchases
            )
            listings = get_sample(*thresholds.unit_prices)
            reports = build_market_reports(
                listings, thresholds.years, thresholds.town_share
            )
            return {**reports, "purchase_frequency_tiers": build_tiers}

        builders = {
            _variant_key(report, thresholds): builder
            for thresholds in scenarios.values()
            for report, builder in build_study(thresholds).items()
        }
        variants = run_concurrently(
            spark, lambda variant: write_scratch(builders[variant]()), builders
        )

        def save_scenario(name: str) -> DataFrame:
            thresholds = scenarios[name]
            path = f"{output_dir}/{name}"
            settings_col = lit(json.dumps(asdict(thresholds))).alias("settings")
            save(
                spark.range(1, numPartitions=1).select(settings_col), f"{path}/settings"
            )
            reports = {
                report: variants[_variant_key(report, thresholds)]
                for report in _REPORT_DEPENDENCIES
            }
            saved = {
                key: save(reports[key].select("*", settings_col), f"{path}/{key}")
                for key in reports
            }
            return (
                compute_control_totals(saved)
                .select(lit(name).alias("scenario"), "*")
                .drop("filled")
            )

        scenario_totals = run_concurrently(spark, save_scenario, scenarios).values()
    baseline_total = F.max(when(col("scenario") == _BASELINE, col("total")))
    return reduce(DataFrame.unionByName, scenario_totals).withColumn(
        "default_total",
        baseline_total.over(Window.partitionBy("report", "column_name")),
    )


def _variant_key(report: str, thresholds: Thresholds) -> str:
    """Return a cache key made of `report` and the threshold values it depends on."""
    return json.dumps(
        [report, *(getattr(thresholds, name) for name in _REPORT_DEPENDENCIES[report])]
    )
