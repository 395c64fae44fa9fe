"""Outlier removal using percentile bounds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from marketlens.functions.conditions import all_of
from marketlens.operators.distributions import (
    with_cumulative_counts,
    discrete,
    measured,
    value_counts,
)
from marketlens.operators.joins import lookup_join
from marketlens.operators.selection import around_percentiles
from marketlens.sources.fingerprints import get_or_compute
from marketlens.sources.scratch import materialize


@dataclass(frozen=True)
class PercentileBound:
    """An exclusive upper or lower bound on a column, defined by a percentile."""

    column: str
    fraction: float
    upper: bool = True
    keep_null: bool = True

    @property
    def side(self) -> str:
        """The tail that this bound trims: "upper" or "lower"."""
        return "upper" if self.upper else "lower"

    @property
    def name(self) -> str:
        """The column name for this bound's limit."""
        return f"{self.column}_{self.side}"

    def admits(self, limit: Column) -> Column:
        """Return a predicate for rows within this bound, given the percentile value `limit`."""
        value = col(self.column)
        in_bounds = value < limit if self.upper else value > limit
        return in_bounds | value.isNull() if self.keep_null else in_bounds


def compute_global_limits(
    rows: DataFrame, bounds: Sequence[PercentileBound]
) -> dict[PercentileBound, Column]:
    """Compute each bound's limit over all of `rows`, as a literal column.

    Limits for an entire source table are cached under the fingerprint of its files. Later jobs
    reuse them without a scan until a file is added, changed or removed.
    """
    percentiles = [(bound.column, bound.fraction) for bound in bounds]

    def compute_limits() -> list[str | None]:
        fractions = [bound.fraction for bound in bounds]
        percentile_counts = around_percentiles(
            rows, [], get_bounded_columns(bounds), fractions
        )
        limits = (
            discrete(name, fraction).cast(rows.schema[name].dataType)
            for name, fraction in percentiles
        )
        # Serialize as strings so that both doubles and decimals round-trip exactly.
        return list(
            percentile_counts.agg(*(limit.cast("string") for limit in limits)).first()
        )

    serialized_limits = (
        get_or_compute(rows, f"discrete percentiles {percentiles}", compute_limits)
        if bounds
        else []
    )
    return {
        bound: lit(serialized).cast(rows.schema[bound.column].dataType)
        for bound, serialized in zip(bounds, serialized_limits)
    }


def within_bounds(rows: DataFrame, bounds: Sequence[PercentileBound]) -> Column:
    """Return a predicate for rows within all bounds. Runs `compute_global_limits` eagerly."""
    return all_of(
        bound.admits(limit)
        for bound, limit in compute_global_limits(rows, bounds).items()
    )


def trim_outliers(rows: DataFrame, bounds: Sequence[PercentileBound]) -> DataFrame:
    """Keep the rows that lie strictly inside all percentile bounds."""
    return rows.filter(within_bounds(rows, bounds))


def trim_outliers_by(
    rows: DataFrame,
    keys: Sequence[str],
    bounds: Sequence[PercentileBound],
    min_values: int,
) -> DataFrame:
    """Keep the rows that lie strictly inside the bounds of their own group.

    Falls back to the global limits where a group has fewer than `min_values` values in a column.
    """
    counts = materialize(value_counts(rows, keys, get_bounded_columns(bounds)))
    global_limits = compute_global_limits(rows, bounds)

    def resolve_limit(bound: PercentileBound) -> Column:
        group_limit = discrete(bound.column, bound.fraction)
        return when(measured(bound.column) >= min_values, group_limit).otherwise(
            global_limits[bound]
        )

    groups = with_cumulative_counts(counts, keys).groupBy(*keys)
    limits = materialize(
        groups.agg(*(resolve_limit(bound).alias(bound.name) for bound in bounds))
    )
    in_bounds = all_of(bound.admits(col(bound.name)) for bound in bounds)
    return lookup_join(rows, limits, keys).filter(in_bounds).select(*rows.columns)


def get_bounded_columns(bounds: Sequence[PercentileBound]) -> list[str]:
    """Return the distinct columns that `bounds` apply to."""
    return list(dict.fromkeys(bound.column for bound in bounds))
