"""Time-on-market reports for listings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    product,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import denoise, ratio, share
from marketlens.listings.terms import (
    DURATION_RANGES,
    LONGER_DURATION_LABEL,
    days_observed,
    is_closed,
)
from marketlens.operators import distributions as dist
from marketlens.operators.correlation import compute_rank_correlations
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_ntile
from marketlens.operators.selection import select_percentile_counts
from marketlens.operators.summaries import rate
from marketlens.sources.scratch import materialize


def duration_profile(sample: DataFrame) -> DataFrame:
    """Summarize price, size and layout of closed listings by duration class and region.

    Each group has one row per combination of tied modes. If all of a group's room counts are null,
    its rooms mode is null; if all of its balcony counts are null, the group is dropped. Only the
    prices and areas near a median are sorted.
    """
    keys = ["duration", "region"]
    measures = ["unit_price", "area", "balconies", "rooms"]
    counts_df = materialize(
        dist.value_counts(sample.filter(is_closed()), keys, measures)
    )

    def median(measure: str) -> Column:
        data_type = sample.schema[measure].dataType
        return dist.discrete(measure, 0.5).cast(data_type).alias(f"{measure}_median")

    def collect_modes(measure: str) -> Column:
        mode = when(col("measure") == measure, col("mode"))
        return collect_list(mode).alias(f"{measure}_mode")

    # Median and mode rows have null `occurrences` after the union, so they do not affect the sums.
    medians_df = select_percentile_counts(counts_df, keys, [0.5]).drop("occurrences")
    modes_df = dist.filter_modes(
        counts_df.filter(col("measure").isin("balconies", "rooms")), keys
    ).select(*keys, "measure", col("value").cast("int").alias("mode"))
    combined_df = counts_df.unionByName(medians_df, allowMissingColumns=True)
    combined_df = combined_df.unionByName(modes_df, allowMissingColumns=True)
    listing_count = dist.measured("unit_price")
    price_sum = dist.value_sum("unit_price", "decimal(10,0)")
    stats_df = combined_df.groupBy(*keys).agg(
        listing_count.alias("listings"),
        ratio(price_sum, listing_count).cast("bigint").alias("unit_price_avg"),
        F.round(denoise(dist.deviation("unit_price")))
        .cast("bigint")
        .alias("unit_price_sd"),
        median("unit_price"),
        bround(denoise(dist.value_sum("area") / listing_count))
        .cast("bigint")
        .alias("area_avg"),
        bround(denoise(dist.deviation("area"))).cast("bigint").alias("area_sd"),
        median("area"),
        median("balconies"),
        median("rooms"),
        collect_modes("balconies"),
        collect_modes("rooms"),
    )
    exploded_df = stats_df.withColumn("balconies_mode", explode("balconies_mode"))
    return exploded_df.withColumn("rooms_mode", explode_outer("rooms_mode"))


def durations_by_price_band(
    sample: DataFrame,
    num_bands: int = 5,
    durations: Iterable[str] = tuple(DURATION_RANGES),
) -> DataFrame:
    """Compute the share of each duration class per region and equal-frequency price band."""
    duration_labels = dict.fromkeys([*durations, LONGER_DURATION_LABEL])
    keys = ["region", "band"]
    closed_df = sample.filter(is_closed()).select(
        "listing_id", "region", "unit_price", "days_listed", "duration"
    )
    ordered_by_price = build_ordered_groups(
        materialize(closed_df), ["region"], ["unit_price", "listing_id"]
    )
    banded_df = materialize(
        with_ntile(ordered_by_price, num_bands, "band").drop("listing_id")
    )
    band_stats_df = banded_df.groupBy(*keys).agg(
        count("*").alias("listings"),
        F.min("unit_price").alias("price_from"),
        F.max("unit_price").alias("price_to"),
        *(
            rate(col("duration") == name).alias(f"{name}_share")
            for name in duration_labels
        ),
    )
    medians_df = (
        dist.compute_distribution(banded_df, keys, ["days_listed"])
        .groupBy(*keys)
        .agg(dist.discrete("days_listed", 0.5).alias("days_median"))
    )
    return band_stats_df.join(medians_df, keys)


def compute_duration_correlations(sample: DataFrame) -> DataFrame:
    """Compute pairwise Spearman correlations between the measures of closed listings, by region."""
    measures = ["days_listed", "unit_price", "area", "rooms", "balconies"]
    correlations_df = compute_rank_correlations(
        sample.filter(is_closed()), ["region"], measures
    )
    return correlations_df.withColumnRenamed("rows", "listings")


def compute_survival_curve(sample: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time on market for each region.

    Open listings are right-censored at the latest publication date in `listings`. The window
    functions run on data pre-aggregated to one row per region and day.
    """
    daily_counts_df = (
        sample.filter(
            filled("published_on") & (~is_closed() | (col("days_listed") >= 0))
        )
        .withColumn("day_no", ceil(days_observed(listings)))
        .groupBy("region", "day_no")
        .agg(count("*").alias("ending"), count_if(is_closed()).alias("removed"))
    )
    region_window = Window.partitionBy("region")
    daily_survival = 1 - share(col("removed"), col("at_risk"))
    return (
        daily_counts_df.withColumn(
            "at_risk", F.sum("ending").over(region_window.orderBy(desc("day_no")))
        )
        .filter(col("removed") > 0)
        .withColumn(
            "survival", product(daily_survival).over(region_window.orderBy("day_no"))
        )
        .select("region", "day_no", "at_risk", "removed", "survival")
    )
