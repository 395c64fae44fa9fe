"""Listing extracts: dates, durations and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    ceil,
    col,
    count,
    count_if,
    desc_nulls_first,
    stddev_samp,
    trunc,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_start
from marketlens.functions.numbers import unit_price
from marketlens.listings.prices import build_price_history
from marketlens.listings.terms import (
    DURATION_RANGES,
    STUDY_YEARS,
    duration_class,
    is_closed,
    removed_on,
)
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_dense_ranks, with_ntile
from marketlens.operators.summaries import aggregate_groups, with_group_aggregates
from marketlens.sources.tables import read_table, read_tables


def all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings table, validated against its schema."""
    return read_table(spark, data_dir, "listings")


def asking_price_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with readable column names, the price in millions and a closed flag."""
    return read_table(spark, data_dir, "listings").select(
        col("listing_id").alias("advert_no"),
        col("published_on").alias("on_market_since"),
        (col("price") / 1e6).alias("price_millions"),
        is_closed().alias("closed"),
    )


def open_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that are still on the market."""
    return (
        read_table(spark, data_dir, "listings").filter(~is_closed()).drop("days_listed")
    )


def quarter_long_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that were removed after 31 to 90 days."""
    listings = read_table(spark, data_dir, "listings")
    return listings.filter(col("days_listed").between(*DURATION_RANGES["quarter"]))


def study_year_listings(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Return listings published in `years`, by default the years with complete data."""
    return read_table(spark, data_dir, "listings", years=years)


def listing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's days on the market and duration bucket."""
    listings = read_table(spark, data_dir, "listings")
    return listings.select(
        "listing_id", "days_listed", duration_class().alias("duration")
    )


def started_days_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed listing's days on the market, rounded up to whole days."""
    closed_listings = read_table(spark, data_dir, "listings").filter(is_closed())
    return closed_listings.select(
        "listing_id", ceil("days_listed").alias("started_days")
    )


def removal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's publication and removal dates."""
    listings = read_table(spark, data_dir, "listings")
    return listings.select(
        "listing_id", "published_on", removed_on().alias("removed_on")
    )


def rounded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each listing's price to the nearest thousand and its days listed half to even."""
    return read_table(spark, data_dir, "listings").select(
        "listing_id",
        F.round("price", -3).alias("price"),
        bround("days_listed").alias("days_listed"),
    )


def listing_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price per square metre to the nearest hundred, before cleaning."""
    price_per_sqm = unit_price(col("price"), col("area")).alias("unit_price")
    return advertised_units(spark, data_dir).select(
        "listing_id", "price", "area", price_per_sqm
    )


def advertised_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to its unit."""
    units = read_table(spark, data_dir, "units")
    return read_table(spark, data_dir, "listings").join(units, "listing_id")


def listings_by_date_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort listings by date, then by descending price. Nulls sort as the largest value."""
    return read_table(spark, data_dir, "listings").orderBy(
        asc_nulls_last("published_on"), desc_nulls_first("price"), "listing_id"
    )


def listing_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing with a non-null price to a price decile, in ascending order."""
    prices = read_table(spark, data_dir, "listings").select("listing_id", "price")
    ordered_prices = build_ordered_groups(
        prices.filter(filled("price")), [], ["price", "listing_id"]
    )
    return with_ntile(ordered_prices, 10, "decile")


def listing_price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price with the mean and sample standard deviation of all prices."""
    prices = read_table(spark, data_dir, "listings").select("listing_id", "price")
    aggregations = {"market_avg": avg("price"), "market_sd": stddev_samp("price")}
    return with_group_aggregates(prices, [], aggregations)


def listing_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each repriced listing, with the previous price on each row."""
    return build_price_history(
        **read_tables(spark, data_dir, ["listings", "listing_updates"])
    )


def yearly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per publication year, with the first and last dates to spot partial years."""
    listings = read_table(spark, data_dir, "listings")
    return listings.groupBy(trunc("published_on", "year").alias("year_start")).agg(
        count("*").alias("listings"),
        F.min("published_on").alias("first_on"),
        F.max("published_on").alias("last_on"),
    )


def monthly_closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and closed listings per publication month."""
    listings = read_table(spark, data_dir, "listings")
    return listings.groupBy(month_start(col("published_on")).alias("month_start")).agg(
        count("*").alias("listings"), count_if(is_closed()).alias("closed")
    )


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published and removed listings for each month that has both, in a single scan."""
    months = read_table(spark, data_dir, "listings").select(
        month_start(col("published_on")).alias("published"),
        month_start(removed_on()).alias("removed"),
    )
    pair_counts = aggregate_groups(months, months.columns, {"listings": count("*")})
    published, removed = (
        pair_counts.groupBy(col(column).alias("month_start")).agg(
            F.sum("listings").alias(column)
        )
        for column in months.columns
    )
    return published.join(removed, "month_start")


def publication_day_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publication dates by total listing count and by closed listing count."""
    dated_listings = read_table(spark, data_dir, "listings").filter(
        filled("published_on")
    )
    counts = {"listings": count("*"), "closed": count_if(is_closed())}
    daily_counts = aggregate_groups(dated_listings, ["published_on"], counts)
    return with_dense_ranks(
        daily_counts, "published_on", {f"{name}_rank": col(name) for name in counts}
    )
