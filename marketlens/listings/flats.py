"""Outlier bounds and layout modes for unit measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from marketlens.listings.terms import UNIT_BOUNDS
from marketlens.operators import distributions as dist
from marketlens.operators.outliers import (
    PercentileBound,
    get_bounded_columns,
    trim_outliers_by,
)


def compute_outlier_bounds(
    units: DataFrame, bounds: Sequence[PercentileBound] = UNIT_BOUNDS
) -> DataFrame:
    """Return one row per bound, with its exact value and the number of units at or beyond it."""

    def build_bound_struct(bound: PercentileBound) -> Column:
        count_outliers = dist.count_from if bound.upper else dist.count_up_to
        return struct(
            lit(bound.column).alias("measure"),
            lit(bound.side).alias("side"),
            dist.measured(bound.column).alias("measured"),
            dist.discrete(bound.column, bound.fraction).cast("double").alias("bound"),
            count_outliers(bound.column, bound.fraction).alias("units_cut"),
        )

    distribution_df = dist.compute_distribution(units, [], get_bounded_columns(bounds))
    return distribution_df.agg(
        array(*map(build_bound_struct, bounds)).alias("lines")
    ).select(inline("lines"))


def filter_outliers_by_city(
    units: DataFrame,
    bounds: Sequence[PercentileBound] = UNIT_BOUNDS,
    min_values: int = 100,
) -> DataFrame:
    """Keep units within their city's bounds, using global bounds for cities with too few values."""
    measurements_df = units.select(
        "listing_id", "city_id", *get_bounded_columns(bounds)
    )
    return trim_outliers_by(measurements_df, ["city_id"], bounds, min_values)


def compute_layout_modes(units: DataFrame) -> DataFrame:
    """Return the modes of room count and balcony count for each city, including ties.

    As in `duration_profile`, a city with only null room counts gets a null mode, and one with only
    null balcony counts gets no row for that measure.
    """
    counts_df = dist.value_counts(units, ["city_id"], ["rooms", "balconies"])
    return (
        dist.filter_modes(counts_df, ["city_id"])
        .filter(col("value").isNotNull() | (col("measure") == "rooms"))
        .withColumnsRenamed({"value": "mode_value", "occurrences": "unit_count"})
    )
