"""Asking price reports: peer comparisons, trends and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    inline,
    max_by,
    min_by,
    struct,
    when,
    year,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_index, month_start
from marketlens.listings.terms import (
    is_closed,
    is_delete,
    filter_plausible_prices,
    join_unit_prices,
)
from marketlens.operators import distributions as dist
from marketlens.operators.clipping import sigma_clip
from marketlens.operators.joins import lookup_join
from marketlens.operators.neighbours import NeighbourSearch
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.sequences import with_lag
from marketlens.sources.scratch import materialize


def compare_to_peer_prices(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Compare each listing's unit price to the median for its city, room count and year."""
    keys = ["city_id", "rooms", "year"]
    priced_df = materialize(
        filter_plausible_prices(listings, units)
        .withColumn("year", year("published_on"))
        .filter(filled(*keys))
        .select("listing_id", "unit_price", *keys)
    )
    peer_groups = dist.compute_distribution(priced_df, keys, ["unit_price"]).groupBy(
        *keys
    )
    medians_df = peer_groups.agg(
        dist.measured("unit_price").alias("peers"),
        dist.discrete("unit_price", 0.5).alias("peer_median"),
    )
    return (
        lookup_join(priced_df, materialize(medians_df), keys)
        .drop(*keys)
        .withColumn("price_ratio", col("unit_price") / col("peer_median"))
    )


def price_index(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each city's monthly median unit price, indexed to its first month and year on year."""
    keys = ["city_id", "month_start"]
    priced_df = (
        filter_plausible_prices(listings, units)
        .filter(filled("city_id", "published_on"))
        .withColumn("month_start", month_start(col("published_on")))
    )
    monthly_groups = dist.compute_distribution(priced_df, keys, ["unit_price"]).groupBy(
        *keys
    )
    medians_df = monthly_groups.agg(
        dist.measured("unit_price").alias("listings"),
        dist.interpolated("unit_price", 0.5).alias("median_price"),
    )
    median = col("median_price")
    city_window = Window.partitionBy("city_id").orderBy(month_index(col("month_start")))
    return medians_df.withColumns(
        {
            "price_index": median / first(median).over(city_window) * 100,
            "year_ratio": median
            / first(median).over(city_window.rangeBetween(-12, -12)),
        }
    )


def compute_clipped_price_ranges(
    listings: DataFrame, units: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute each city's unit price range after removing outliers by iterative sigma clipping."""
    priced_df = join_unit_prices(listings, units).filter(
        (col("price") > 0) & filled("city_id")
    )
    return sigma_clip(priced_df, "city_id", "unit_price", num_stddevs).select(
        "city_id",
        col("initial").alias("listings"),
        "kept",
        "rounds",
        col("low").alias("price_min"),
        col("high").alias("price_max"),
        col("mean").alias("price_avg"),
    )


def find_comparables(
    listings: DataFrame, units: DataFrame, count: int = 5, lookback_days: int = 365
) -> DataFrame:
    """Match open listings to the recent closed ones nearest in area, by city and room count."""
    priced_df = materialize(
        join_unit_prices(listings, units)
        .filter((col("price") > 0) & filled("published_on", "city_id", "rooms"))
        .select(
            "listing_id",
            "city_id",
            "rooms",
            "area",
            "published_on",
            "price",
            "days_listed",
        )
    )
    open_df = priced_df.filter(~is_closed())
    search = NeighbourSearch(
        keys=["city_id", "rooms"],
        value="area",
        day="published_on",
        identifier="listing_id",
        count=count,
        lookback_days=lookback_days,
        digits=4,
    )
    neighbours_df = search.run(
        open_df, priced_df.filter(is_closed()).drop("days_listed")
    )
    return (
        lookup_join(open_df, neighbours_df, search.probe_columns, "inner")
        .select("listing_id", inline("neighbours"))
        .select(
            "listing_id",
            "place",
            col("candidate.listing_id").alias("comparable_id"),
            col("gap").alias("area_gap"),
            col("candidate.price").alias("comparable_price"),
        )
    )


def build_price_history(listings: DataFrame, listing_updates: DataFrame) -> DataFrame:
    """Return each positive price of every repriced listing, along with its `previous_price`.

    The initial price from `listings` sorts first and has a null `changed_at`.
    """
    has_positive_price = col("price") > 0
    updates_df = listing_updates.filter(has_positive_price & ~is_delete()).select(
        "listing_id", "changed_at", "update_id", "price"
    )
    initial_df = listings.filter(has_positive_price).join(
        updates_df.select("listing_id").distinct(), "listing_id"
    )
    history_df = updates_df.distinct().unionByName(
        initial_df.select("listing_id", "price"), allowMissingColumns=True
    )
    ordered_by_time = build_ordered_groups(
        materialize(history_df), ["listing_id"], ["changed_at", "update_id"]
    )
    return with_lag(ordered_by_time, "price", "previous_price")


def summarize_price_changes(
    listings: DataFrame, listing_updates: DataFrame
) -> DataFrame:
    """Summarize the number and size of asking price changes for each repriced listing."""
    sort_key = struct("changed_at", "update_id")
    price_drop = col("previous_price") - col("price")
    return (
        build_price_history(listings, listing_updates)
        .groupBy("listing_id")
        .agg(
            min_by("price", sort_key).alias("first_price"),
            max_by("price", sort_key).alias("last_price"),
            count_if(price_drop > 0).alias("cuts"),
            count_if(price_drop < 0).alias("raises"),
            F.max(when(price_drop > 0, price_drop)).alias("largest_cut"),
            F.min(when(price_drop > 0, col("changed_at"))).alias("first_cut_at"),
        )
    )
