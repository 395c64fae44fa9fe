"""Exact percentiles for groups of any size, using histogram refinement instead of a full sort.

The first pass counts each group's values in buckets about one percent wide. These counts identify
the buckets that contain the target ranks, and a second pass keeps only their values. A bucket that
is still too large for one task is recursively split into equal-width sub-buckets. Only the
remaining values are sorted, and only the histograms and the target buckets' values are shuffled.

Compute the percentiles from the result with the aggregates in `distributions`:

    around_percentiles(units, ["city_id"], ["area"], [0.5]).groupBy("city_id").agg(
        discrete("area", 0.5)
    )
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log2,
    rint,
    signum,
    try_divide,
    when,
)

from marketlens.functions.conditions import any_of
from marketlens.operators.distributions import as_ratio
from marketlens.operators.joins import lookup_join
from marketlens.sources.scratch import materialize, release

# Maximum number of values per bucket to sort in a single task.
MAX_SORTED_VALUES = 1 << 18

_BUCKETS_PER_DOUBLING = 64
_SUB_BUCKETS_PER_BUCKET = 4096
# Larger than the absolute value of any double's base-2 logarithm.
_LOGARITHM_OFFSET = 1100


def around_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    fractions: Collection[float],
) -> DataFrame:
    """Return only the `compute_distribution` rows needed for these percentiles of numeric `measures`.

    The result supports the `discrete` and `interpolated` percentiles at `fractions` and each
    group's `total`, but no other statistic. `rows` is read twice, so it should be a stored table.
    """
    values = rows.unpivot(list(keys), list(measures), "measure", "value")
    occurrences = col("value").isNotNull().cast("bigint")
    return select_percentile_counts(
        values.withColumn("occurrences", occurrences), keys, fractions
    )


def select_percentile_counts(
    counts: DataFrame, keys: Sequence[str], fractions: Collection[float]
) -> DataFrame:
    """Like `around_percentiles`, but from stored `value_counts`, which may repeat a value."""
    group, value = [*keys, "measure"], col("value")
    bucket_keys = [*group, "_before", "_bucket"]
    low = col("_low")
    high = col("_high")
    values = counts.select(*group, "value", "occurrences").withColumns(
        {
            "_before": lit(0),
            "total": lit(None).cast("bigint"),
            "_bucket": _log_bucket(value),
        }
    )
    while True:
        histogram = values.groupBy(*group, "_before", "total", "_bucket").agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("_rows"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
        target_buckets = _filter_percentile_buckets(
            histogram, group, "_bucket", fractions
        )
        num_below = (col("at_most") - col("occurrences")).alias("_below")
        buckets = materialize(
            target_buckets.select(*bucket_keys, num_below, "total", "_rows", low, high)
        )
        candidates = (
            lookup_join(values.drop("total"), buckets, bucket_keys, "inner")
            .groupBy(*group, col("_below").alias("_before"), "total", low, high, value)
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        if buckets.filter((low < high) & (col("_rows") > MAX_SORTED_VALUES)).isEmpty():
            selected = _filter_percentile_buckets(candidates, group, "value", fractions)
            return selected.select(*group, "value", "occurrences", "at_most", "total")
        # A bucket's min and max fall into different sub-buckets, so every iteration makes progress.
        relative_position = try_divide(
            (value - low).cast("double"), (high - low).cast("double")
        )
        sub_bucket = rint(relative_position * _SUB_BUCKETS_PER_BUCKET)
        previous_values = values
        values = materialize(
            candidates.withColumn("_bucket", sub_bucket).drop(low, high)
        )
        release(previous_values, buckets)


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket id that is non-decreasing in `value`, for any sign or magnitude."""
    as_double = value.cast("double")
    magnitude_bucket = rint(
        (log2(F.abs(as_double)) + _LOGARITHM_OFFSET) * _BUCKETS_PER_DOUBLING
    )
    return when(as_double == 0, 0.0).otherwise(signum(as_double) * magnitude_bucket)


def _filter_percentile_buckets(
    histogram: DataFrame,
    group: Sequence[str],
    order_col: str,
    fractions: Collection[float],
) -> DataFrame:
    """Add cumulative counts and keep the sub-buckets holding a rank adjacent to a target percentile.

    `_before` is the number of values in the group that precede the parent bucket. A group with no
    non-null values keeps its null row.
    """
    bucket_window = Window.partitionBy(*group, "_before").orderBy(order_col)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = col("at_most")
    total = col("total")

    def is_adjacent_to_percentile(numerator: int, denominator: int) -> Column:
        scaled_index = (total - 1) * numerator
        num_below = cumulative_count - col("occurrences")
        return ((num_below - 1) * denominator < scaled_index) & (
            scaled_index < cumulative_count * denominator
        )

    is_target = any_of(
        is_adjacent_to_percentile(*as_ratio(fraction)) for fraction in set(fractions)
    )
    return histogram.withColumns(
        {
            "at_most": col("_before") + F.sum("occurrences").over(bucket_window),
            "total": coalesce(total, F.sum("occurrences").over(full_bucket_window)),
        }
    ).filter(is_target | (total == 0))
