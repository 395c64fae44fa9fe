"""Exact percentiles, modes and moments, all computed from one table of value counts.

Spark's built-in exact percentile holds all values of a group in the memory of one task. This module
counts equal values first, mostly map-side, and then computes cumulative counts slice by slice. The
statistics are ordinary aggregates over the result:

    compute_distribution(units, ["city_id"], ["area"]).groupBy("city_id").agg(discrete("area", 0.5))

If only a few percentiles are needed, `selection` computes them without this sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, rank, sqrt, when, zeroifnull

from marketlens.functions.numbers import to_integer_ratio
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.sequences import with_running_total
from marketlens.sources.scratch import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count the `occurrences` of each `value` per group and `measure`.

    Values are cast to the common type of the measures. Null is included with 0 occurrences, so
    all-null groups are preserved.
    """
    return (
        df.unpivot(list(keys), list(measures), "measure", "value")
        .groupBy(*keys, "measure", "value")
        .agg(F.count("value").alias("occurrences"))
    )


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count `at_most` and the group `total` to materialized value counts."""
    groups = build_ordered_groups(counts, [*keys, "measure"], ["value"])
    return with_running_total(groups, col("occurrences"), "at_most", "total")


def compute_distribution(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute cumulative value counts of `measures` per group in a single pass over `df`."""
    return with_cumulative_counts(materialize(value_counts(df, keys, measures)), keys)


def filter_modes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter value counts to the most frequent values per group and measure, including ties.

    An all-null group keeps its null row.
    """
    frequency_window = Window.partitionBy(*keys, "measure").orderBy(desc("occurrences"))
    return (
        counts.withColumn("_rank", rank().over(frequency_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def measured(measure: str) -> Column:
    """Aggregate function: return the number of non-null values."""
    return zeroifnull(F.sum(_column_for_measure(measure, "occurrences")))


def discrete(measure: str, fraction: float) -> Column:
    """Aggregate function: return the discrete percentile, at ascending rank `ceil(fraction * n)`."""
    return F.min(when(_reaches_percentile(fraction), _column_for_measure(measure)))


def interpolated(measure: str, fraction: float) -> Column:
    """Aggregate function: return the linearly interpolated percentile, at rank `1 + fraction * (n - 1)`."""
    numerator, denominator = as_ratio(fraction)
    offset = (col("total") - 1) * numerator
    lower = F.min(
        when(col("at_most") * denominator > offset, _column_for_measure(measure))
    )
    upper = F.min(
        when((col("at_most") - 1) * denominator >= offset, _column_for_measure(measure))
    )
    remainder = (
        (F.max(_column_for_measure(measure, "total")) - 1) * numerator % denominator
    )
    return lower + (upper - lower) * remainder / denominator


def count_from(measure: str, fraction: float) -> Column:
    """Aggregate function: count the values at or above the discrete percentile."""
    return zeroifnull(
        F.sum(
            when(
                _reaches_percentile(fraction),
                _column_for_measure(measure, "occurrences"),
            )
        )
    )


def count_up_to(measure: str, fraction: float) -> Column:
    """Aggregate function: count the values at or below the discrete percentile."""
    return zeroifnull(
        F.min(
            when(_reaches_percentile(fraction), _column_for_measure(measure, "at_most"))
        )
    )


def value_sum(measure: str, data_type: str = "double") -> Column:
    """Aggregate function: return the sum of the values after casting them to `data_type`."""
    return F.sum(_column_for_measure(measure).cast(data_type) * col("occurrences"))


def deviation(measure: str, centre: Column | float = 0) -> Column:
    """Aggregate function: return the sample standard deviation, or null for fewer than two values.

    Uses the sum-of-squares formula. If the spread may be tiny relative to the values, pass a
    `centre` near their mean to avoid catastrophic cancellation.
    """
    count = measured(measure)
    centred = (_column_for_measure(measure) - centre).cast("double")
    total, sum_squares = (
        F.sum(centred**power * col("occurrences")) for power in (1, 2)
    )
    sum_squared_deviations = greatest(sum_squares - total**2 / count, lit(0.0))
    return when(count > 1, sqrt(sum_squared_deviations / (count - 1)))


def as_ratio(fraction: float) -> tuple[int, int]:
    """Convert a percentile to a numerator and denominator, so that ranks use integer arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A percentile lies between 0 and 1, not at {fraction}")
    return to_integer_ratio(fraction)


def _column_for_measure(measure: str, column: str = "value") -> Column:
    return when(col("measure") == measure, col(column))


def _reaches_percentile(fraction: float) -> Column:
    numerator, denominator = as_ratio(fraction)
    return col("at_most") * denominator >= col("total") * numerator
