"""Rate and dispersion aggregates, and helpers that add global or group aggregates to rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, stddev_samp

from marketlens.functions.numbers import (
    denoise,
    ratio,
    share,
    coefficient_of_variation_pct,
)
from marketlens.operators.joins import lookup_join
from marketlens.sources.scratch import materialize


def rate(condition: Column, digits: int | None = None) -> Column:
    """Aggregate to the fraction of rows matching `condition`, rounded if `digits` is given."""
    match_count = count_if(condition)
    row_count = count("*")
    return (
        share(match_count, row_count)
        if digits is None
        else ratio(match_count, row_count, digits).cast("double")
    )


def rounded_stddev(value: Column | str, digits: int) -> Column:
    """Aggregate to the sample standard deviation, rounded half away from zero."""
    return F.round(denoise(stddev_samp(value)), digits)


def coefficient_of_variation(
    value: Column | str, rounded_mean: Column, digits: int
) -> Column:
    """Aggregate to the standard deviation, rounded to `digits`, as a percent of `rounded_mean`."""
    return coefficient_of_variation_pct(rounded_stddev(value, digits), rounded_mean)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable in any DataFrame."""
    return df.agg(agg_expr).scalar()


def with_share_of_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add each row's fraction of the column total. Scans `df` twice."""
    return df.withColumn(name, share(col(column), global_aggregate(df, F.sum(column))))


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute the named aggregates per group and materialize them for joining back."""
    grouped = df.groupBy(*keys)
    return materialize(
        grouped.agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window. Null keys also form a group.

    Groups are aggregated and joined back, so a large group is never shuffled to a single task.
    """
    if not keys:
        return df.withColumns(
            {
                name: global_aggregate(df, agg_expr)
                for name, agg_expr in aggregates.items()
            }
        )
    return lookup_join(df, aggregate_groups(df, keys, aggregates), keys)
