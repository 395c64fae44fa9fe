"""Forecast the number of listings published and removed in each city.

Most cities have too little data for a model of their own, so the trend, seasonality and removal
hazard by age are pooled across all cities. Each city's forecast then depends on its share of
recent publications and on its open listings.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    broadcast,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_index
from marketlens.listings.terms import is_closed, removed_on
from marketlens.sources.scratch import materialize

_SHARE_HALF_LIFE_MONTHS = 24
_TOLERANCE = 1e-9


def forecast_listings(
    listings: DataFrame,
    units: DataFrame,
    start: date = date(2018, 7, 1),
    horizon_months: int = 12,
) -> DataFrame:
    """Return `actual` and `forecast` listing counts per city, `measure` and month from `start`.

    The measures are `published` and `removed`. Forecasts use only data from before the month of
    `start`, and only cities that had a listing by then are included.
    """
    origin = lit(start.replace(day=1))

    def months_ahead(day: Column) -> Column:
        return least(month_index(day) - month_index(origin), lit(horizon_months))

    cohorts = materialize(
        listings.join(units, "listing_id")
        .filter(
            filled("published_on", "city_id")
            & (~is_closed() | (col("days_listed") >= 0))
        )
        .groupBy(
            "city_id",
            months_ahead(col("published_on")).alias("published"),
            months_ahead(removed_on()).alias("removed"),
        )
        .count()
    )
    count = col("count")
    ahead = col("ahead")
    is_historical = col("published") < 0
    censored_removal_month = least("removed", lit(0))
    # Safe to collect: the full history aggregates to at most three rows per month.
    history = cohorts.filter(is_historical)
    last_observed_age = least("removed", lit(-1)) - col("published")
    publication_counts = history.groupBy("published").sum("count").collect()
    survival_counts = (
        history.groupBy(last_observed_age, censored_removal_month < 0)
        .sum("count")
        .collect()
    )
    weights = listings.sparkSession.createDataFrame(
        _build_forecast_weights(publication_counts, survival_counts, horizon_months)
    )

    def aggregate_measure(measure: str, listing_weight: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            F.sum(when(col(measure) == ahead, count).otherwise(0)).alias("actual"),
            F.sum(count * listing_weight).alias("forecast"),
        )

    removal_weight = col("later_removed") + when(
        censored_removal_month == 0, col("leaves")
    ).otherwise(0)
    measures = array(
        aggregate_measure("published", col("later_published")),
        aggregate_measure("removed", removal_weight),
    )
    return (
        cohorts.withColumn("ahead", explode(sequence(lit(0), lit(horizon_months - 1))))
        .join(broadcast(weights), ["published", "ahead"], "left")
        .groupBy("city_id", "ahead")
        .agg(bool_or(is_historical).alias("had_listings"), measures.alias("lines"))
        .filter("had_listings")
        .select(
            "city_id", add_months(origin, ahead).alias("month_start"), inline("lines")
        )
    )


def _build_forecast_weights(
    publication_counts: list[tuple[int, int]],
    survival_counts: list[tuple[int, bool, int]],
    horizon_months: int,
) -> pa.Table:
    """Build per-listing forecast weights for each past `published` month and each month `ahead`.

    `later_published` and `later_removed` are the listing's contribution to its city's future
    publications and to their removals. `leaves` is the probability that the listing itself is
    removed that month, if still open at the cutoff. `publication_counts` holds (month, count) rows
    and `survival_counts` holds (last observed age, was removed, count) rows.
    """
    first_month = min((month for month, _ in publication_counts), default=-1)
    past_months = np.arange(first_month, 0)
    future_months = np.arange(horizon_months)
    published, at_risk, removed = np.zeros((3, len(past_months)))
    for month, count in publication_counts:
        published[month] = count
    for age, was_removed, count in survival_counts:
        at_risk[: age + 1] += count
        removed[age] += count * was_removed
    hazard = np.pad(removed / np.maximum(at_risk, 1), (0, horizon_months))

    def removal_probabilities(age: int) -> np.ndarray:
        future_hazard = hazard[age : age + horizon_months]
        return future_hazard * np.cumprod(np.append(1, 1 - future_hazard[:-1]))

    publication_forecast = _forecast_seasonal_trend(
        _trim_to_last_gap(published), horizon_months
    )
    removal_forecast = np.convolve(publication_forecast, removal_probabilities(0))[
        :horizon_months
    ]
    recency_weights = 2.0 ** (past_months / _SHARE_HALF_LIFE_MONTHS)
    shares = recency_weights / (recency_weights @ published or 1)
    return pa.table(
        {
            "published": past_months.repeat(horizon_months),
            "ahead": np.tile(future_months, len(past_months)),
            "later_published": np.outer(shares, publication_forecast).ravel(),
            "later_removed": np.outer(shares, removal_forecast).ravel(),
            "leaves": np.concatenate(
                [removal_probabilities(-month) for month in past_months]
            ),
        }
    )


def _trim_to_last_gap(counts: np.ndarray) -> np.ndarray:
    """Return the counts after the last gap of a year or more, so no trend is fitted across it.

    Otherwise one mistyped date could put a century of zeros before the real data.
    """
    active_months = np.flatnonzero(counts)
    segment_starts = active_months[np.diff(active_months, prepend=-np.inf) > 12]
    return counts[segment_starts.max(initial=0) :]


def _forecast_seasonal_trend(counts: np.ndarray, horizon_months: int) -> np.ndarray:
    """Forecast monthly counts with a least-squares linear trend and multiplicative seasonality.

    With under two years of data, trend and seasonality cannot be separated, so the mean is used.
    """
    if len(counts) < 24:
        return np.full(horizon_months, counts.sum() / max(len(counts), 1))
    past_months = np.arange(-len(counts), 0)
    future_months = np.arange(horizon_months)
    season = past_months % 12
    seasonal_factors = np.ones(12)
    error = np.inf
    while True:
        coefficients = np.linalg.lstsq(
            np.vander(past_months, 2) * seasonal_factors[season, None], counts
        )[0]
        trend = np.polyval(coefficients, past_months)
        seasonal_factors = np.bincount(season, counts * trend) / (
            np.bincount(season, trend**2) + _TOLERANCE
        )
        previous_error = error
        error = np.square(trend * seasonal_factors[season] - counts).sum()
        if previous_error - error <= _TOLERANCE * (counts @ counts):
            return (
                np.polyval(coefficients, future_months)
                * seasonal_factors[future_months % 12]
            ).clip(0)
