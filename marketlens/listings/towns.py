"""Reports comparing the towns outside the core city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count

from marketlens.functions.numbers import denoise, mean_ceiling, ratio
from marketlens.listings.terms import OUTER_REGION, TOWN_SHARE, is_closed
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import keep_largest_groups
from marketlens.operators.summaries import rate, coefficient_of_variation
from marketlens.sources.scratch import materialize


def build_city_scorecard(
    sample: DataFrame, town_share: float = TOWN_SHARE
) -> DataFrame:
    """Compute market metrics for the top `town_share` of outer-region towns by listing count.

    Towns are grouped by name.
    """
    town_groups = _filter_outer_region(sample).groupBy("city")
    metrics_df = town_groups.agg(
        count("*").alias("listings"),
        rate(is_closed(), 2).alias("closed_share"),
        _rounded_mean("unit_price", -2).alias("unit_price_avg"),
        bround(denoise(avg("area"))).cast("bigint").alias("area_avg"),
        mean_ceiling("days_listed").alias("days_listed_avg"),
    )
    return keep_largest_groups(metrics_df, "city", "listings", town_share)


def compute_city_variation(scorecard: DataFrame) -> DataFrame:
    """Return one row with the unweighted variation in price and area across scorecard towns."""
    unit_price_mean = _rounded_mean("unit_price_avg")
    area_mean = _rounded_mean("area_avg", half_even=True)
    return scorecard.agg(
        unit_price_mean.alias("unit_price_mean"),
        coefficient_of_variation("unit_price_avg", unit_price_mean, digits=0).alias(
            "unit_price_cv_pct"
        ),
        area_mean.alias("area_mean"),
        coefficient_of_variation("area_avg", area_mean, digits=2).alias("area_cv_pct"),
    )


def get_busy_city_listings(
    sample: DataFrame, town_share: float = TOWN_SHARE
) -> DataFrame:
    """Return the listings aggregated by `build_city_scorecard`, with their town's listing count."""
    detail_columns = ["unit_price", "area", "days_listed"]
    outer_region_df = materialize(
        _filter_outer_region(sample).select("listing_id", "city", *detail_columns)
    )
    city_counts_df = outer_region_df.groupBy("city").agg(
        count("*").alias("city_listings")
    )
    top_cities_df = keep_largest_groups(
        city_counts_df, "city", "city_listings", town_share
    )
    return lookup_join(outer_region_df, top_cities_df, ["city"], "inner").select(
        "listing_id", "city", "city_listings", *detail_columns
    )


def _filter_outer_region(sample: DataFrame) -> DataFrame:
    return sample.filter(col("region") == OUTER_REGION)


def _rounded_mean(column: str, digits: int = 0, *, half_even: bool = False) -> Column:
    return ratio(F.sum(column), count(column), digits, half_even=half_even).cast(
        "bigint"
    )
