"""Seasonality and monthly inventory reports based on listing publications and removals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    trunc,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import in_years, month_name, month_index, month_start
from marketlens.functions.numbers import denoise, ratio, share
from marketlens.listings.terms import STUDY_YEARS, duration_class, is_closed, removed_on
from marketlens.operators.summaries import global_aggregate
from marketlens.sources.scratch import materialize


def build_listing_calendar(
    listings: DataFrame, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Return listings published in `years`, with removal date, month names and duration class."""
    published_on = col("published_on")
    return listings.filter(in_years(published_on, *years)).select(
        "listing_id",
        trunc(published_on, "year").alias("published_year"),
        month_name(published_on).alias("published_month"),
        removed_on().alias("removed_on"),
        month_name(removed_on()).alias("removed_month"),
        duration_class().alias("duration"),
    )


def seasonality(sample: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Rank calendar months by publications and removals of closed listings published in `years`.

    Only months with both a publication and a removal are included. Averages are computed over the
    listings removed in each month.
    """
    is_removal = col("is_removal")
    monthly_df = (
        _build_listing_events(
            sample.filter(is_closed() & in_years(col("published_on"), *years))
        )
        .groupBy(month("day"))
        .agg(
            month_name(F.min("day")).alias("month"),
            *_event_count_columns(),
            F.sum(when(is_removal, col("unit_price"))).alias("unit_price_sum"),
            avg(when(is_removal, col("area"))).alias("area_avg"),
        )
        .filter((col("published") > 0) & (col("removed") > 0))
    )

    def rank_months_by(column: str) -> Column:
        rank = dense_rank().over(Window.orderBy(desc(column)))
        return rank.cast("bigint").alias(f"{column}_rank")

    return monthly_df.select(
        "month",
        "published",
        rank_months_by("published"),
        "removed",
        rank_months_by("removed"),
        ratio(col("unit_price_sum"), col("removed"), -3)
        .cast("bigint")
        .alias("unit_price_avg"),
        F.round(denoise(col("area_avg"))).cast("bigint").alias("area_avg"),
    )


def compute_monthly_inventory(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Count published, removed and active listings by city and month, with months of supply.

    Each city has a row for every month from its first publication to the latest one in any city.
    """
    valid_df = listings.join(units, "listing_id").filter(
        filled("published_on", "city_id") & (~is_closed() | (col("days_listed") >= 0))
    )
    monthly_df = materialize(
        _build_listing_events(valid_df)
        .groupBy("city_id", month_start(col("day")).alias("month"))
        .agg(*_event_count_columns())
    )
    last_month = global_aggregate(
        monthly_df.filter(col("published") > 0), F.max("month")
    )
    city_window = Window.partitionBy("city_id").orderBy("month")
    next_month = coalesce(lead("month").over(city_window), add_months("last_month", 1))
    # Forward-fill months without events from the most recent month that has any.
    gap_filled_df = (
        monthly_df.withColumn("last_month", last_month)
        .filter(col("month") <= col("last_month"))
        .select(
            "*",
            F.sum(col("published") - col("removed")).over(city_window).alias("active"),
            (month_index(next_month) - month_index(col("month"))).alias("covered"),
        )
        .withColumn("later", explode(sequence(lit(0), col("covered") - 1)))
    )
    return gap_filled_df.select(
        "city_id",
        add_months("month", "later").alias("month_start"),
        *(
            when(col("later") == 0, col(column)).otherwise(0).alias(column)
            for column in ("published", "removed")
        ),
        "active",
    ).withColumn("supply_months", share(col("active"), col("removed")))


def _build_listing_events(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per publication or removal event, dated by `day`."""
    event_dates = array("published_on", removed_on())
    return (
        listings.select("*", posexplode(event_dates).alias("event_no", "day"))
        .filter(filled("day"))
        .withColumn("is_removal", col("event_no") == 1)
    )


def _event_count_columns() -> list[Column]:
    is_removal = col("is_removal")
    return [
        count_if(~is_removal).alias("published"),
        count_if(is_removal).alias("removed"),
    ]
