"""Entry points for the property market reports. Each reads its tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.listings import durations, flats, prices, reposts, seasons, towns
from marketlens.listings.sample import (
    DEFAULT_RULES,
    Market,
    SampleRules,
    build_sample,
    build_sample_funnel,
)
from marketlens.listings.terms import STUDY_YEARS, TOWN_SHARE
from marketlens.sources.steps import SharedSteps
from marketlens.sources.tables import read_table, read_tables

_LISTING_TABLES = ["listings", "units"]


def listing_sample(
    spark: SparkSession, data_dir: str, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Build the cleaned sample of town listings shared by the market reports."""
    return build_sample(Market.read(spark, data_dir), rules)


def listing_sample_funnel(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
) -> DataFrame:
    """Count the rows dropped by each of the sample's cleaning rules."""
    return build_sample_funnel(Market.read(spark, data_dir), rules, years)


def listing_duration_profile(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules = DEFAULT_RULES,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Summarize price, size and layout of closed listings by region and time on market."""
    return durations.duration_profile(
        _load_report_sample(spark, data_dir, rules, steps)
    )


def duration_by_price_band(
    spark: SparkSession, data_dir: str, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Compare time on market across the unit price quintiles of each region."""
    sample = listing_sample(spark, data_dir, rules)
    return durations.durations_by_price_band(sample, durations=rules.durations)


def listing_rank_correlations(
    spark: SparkSession, data_dir: str, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Compute rank correlations between time on market, price, size and layout by region."""
    return durations.compute_duration_correlations(
        listing_sample(spark, data_dir, rules)
    )


def listing_survival_curve(
    spark: SparkSession, data_dir: str, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the share of each region's listings still on the market after each day."""
    market = Market.read(spark, data_dir)
    return durations.compute_survival_curve(
        build_sample(market, rules), market.listings
    )


def listing_seasonality(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Rank calendar months by the number of listings published and removed."""
    return seasons.seasonality(
        _load_report_sample(spark, data_dir, rules, steps, years), years
    )


def listing_calendar(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Return each listing in the study years with its removal date, months and duration class."""
    return seasons.build_listing_calendar(
        read_table(spark, data_dir, "listings", years=years), years
    )


def city_monthly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, removed and active listings by city and month, with months of supply."""
    return seasons.compute_monthly_inventory(
        **read_tables(spark, data_dir, _LISTING_TABLES)
    )


def listing_city_scorecard(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules = DEFAULT_RULES,
    town_share: float = TOWN_SHARE,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Compute market metrics for the top outer-region towns by listing count (half by default)."""
    return towns.build_city_scorecard(
        _load_report_sample(spark, data_dir, rules, steps), town_share
    )


def listing_city_variation(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules = DEFAULT_RULES,
    town_share: float = TOWN_SHARE,
    steps: SharedSteps | None = None,
) -> DataFrame:
    """Measure the variation in mean price and mean area across the scorecard's towns."""
    return towns.compute_city_variation(
        listing_city_scorecard(spark, data_dir, rules, town_share, steps)
    )


def busy_city_listings(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules = DEFAULT_RULES,
    town_share: float = TOWN_SHARE,
) -> DataFrame:
    """Return the individual listings aggregated in the town scorecard."""
    return towns.get_busy_city_listings(
        listing_sample(spark, data_dir, rules), town_share
    )


def unit_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile bounds for outlier units and the number of units each excludes."""
    return flats.compute_outlier_bounds(read_table(spark, data_dir, "units"))


def unit_trim_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out outlier units using per-city percentile bounds."""
    return flats.filter_outliers_by_city(read_table(spark, data_dir, "units"))


def city_layout_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modes of room count and balcony count for each city, including ties."""
    return flats.compute_layout_modes(read_table(spark, data_dir, "units"))


def listing_peer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price per square metre to peers by city, room count and year."""
    return prices.compare_to_peer_prices(
        **read_tables(spark, data_dir, _LISTING_TABLES)
    )


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly median price per square metre, as an index and year on year."""
    return prices.price_index(**read_tables(spark, data_dir, _LISTING_TABLES))


def city_price_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's sigma-clipped range of prices per square metre."""
    return prices.compute_clipped_price_ranges(
        **read_tables(spark, data_dir, _LISTING_TABLES)
    )


def listing_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar recent closed listings as pricing comparables for each open one."""
    return prices.find_comparables(**read_tables(spark, data_dir, _LISTING_TABLES))


def listing_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of asking price changes for each repriced listing."""
    return prices.summarize_price_changes(
        **read_tables(spark, data_dir, ["listings", "listing_updates"])
    )


def listing_repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are likely reposts of the same flat."""
    return reposts.find_repost_groups(**read_tables(spark, data_dir, _LISTING_TABLES))


def flat_market_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flat's total time on market, merging its reposts into a single period."""
    tables = read_tables(spark, data_dir, _LISTING_TABLES)
    return reposts.merge_reposts(
        tables["listings"], reposts.find_repost_groups(**tables)
    )


def _load_report_sample(
    spark: SparkSession,
    data_dir: str,
    rules: SampleRules,
    steps: SharedSteps | None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Load a sample covering at least `years`. A shared sample covers all years to allow reuse."""
    market = Market.read(spark, data_dir, None if steps else years)
    sample = build_sample(market, rules).drop("listing_id")
    return steps.share(sample, *vars(market).values()) if steps else sample
