"""Single-pass quantiles, distinct counts and heavy hitters using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_start
from marketlens.functions.numbers import whole_quotient
from marketlens.listings.terms import join_unit_prices
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import is_sale

_OVERALL_LABEL = "all"
# Quantile sketches have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# HyperLogLog with 2^13 registers: at most 8 kB, with a standard error of about 1.1%.
_REGISTER_BITS = 13
# A frequent-items sketch with m counters has a count error of at most 3.5/m of its input rows.
_FREQUENCY_ERROR = 3.5
_NUM_MERGE_TASKS = 64
_SUMMARY_POINTS = 500


def estimate_amount_quantiles(
    purchases: DataFrame, percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per month and overall. The overall result includes undated rows.

    Aggregation runs in two stages so that no task reads a sketch from every input partition. Each
    period's sketches are merged in groups, and each group emits evenly spaced quantiles weighted by
    its row count. The final percentiles are computed from these weighted points. The combined rank
    error is at most 0.15%.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    points = percentile_approx("amount", expr(f"array({midpoints})"), _RANK_ACCURACY)
    period = when(col("pooled") == 1, _OVERALL_LABEL).otherwise(
        date_format("month", "yyyy-MM")
    )
    period_window = Window.partitionBy("period")
    weighted_points = (
        purchases.filter(filled("amount"))
        .withColumn("month", month_start(col("purchased_at")))
        .withColumn("merge_task", spark_partition_id() % _NUM_MERGE_TASKS)
        .groupingSets([["merge_task", "month"], ["merge_task"]], "merge_task", "month")
        .agg(
            grouping("month").alias("pooled"),
            count("*").alias("weight"),
            points.alias("at"),
        )
        .select(period.alias("period"), "weight", explode("at").alias("point"))
        .filter(filled("period"))
        .withColumn("at_most", F.sum("weight").over(period_window.orderBy("point")))
        .withColumn("total", F.sum("weight").over(period_window))
    )
    return (
        weighted_points.withColumn("pct", explode(lit(list(percents))))
        .filter(col("at_most") * 100 >= col("total") * col("pct"))
        .groupBy("period", "pct")
        .agg(
            whole_quotient(F.max("total"), lit(_SUMMARY_POINTS)).alias("amounts"),
            F.min("point").cast("double").alias("estimate"),
        )
    )


def estimate_city_bounds(
    listings: DataFrame, units: DataFrame, tail: float = 0.01
) -> DataFrame:
    """Estimate each city's `tail` and `1 - tail` quantiles of area, ceiling height, unit price."""
    sizes = units.unpivot("city_id", ["area", "ceiling_height"], "measure", "value")
    prices = join_unit_prices(listings, units).unpivot(
        "city_id", "unit_price", "measure", "value"
    )
    bounds = percentile_approx("value", [tail, 1 - tail], _RANK_ACCURACY)
    return (
        sizes.unionByName(prices)
        .filter(filled("value"))
        .groupBy("city_id", "measure")
        .agg(
            count("*").alias("measured"),
            bounds[0].alias("low_bound"),
            bounds[1].alias("high_bound"),
        )
    )


def build_monthly_reach_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the exact `sales` count and a mergeable HLL sketch of `buyers` per item and month."""
    return (
        purchases.filter(is_sale() & filled("user_id", "item_id", "purchased_at"))
        .groupBy("item_id", month_start(col("purchased_at")).alias("month"))
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_item_reach(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into item sales and estimated buyers by month, year and overall."""
    periods = array(
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit(_OVERALL_LABEL),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("item_id", "period")
        .agg(
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def find_heavy_hitters(purchases: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users and items that account for at least `min_share` of rows, with estimated counts.

    The count error is at most `min_share / 4` of all rows, regardless of row order. A threshold of
    `0.75 * min_share` therefore gives no false negatives, and no false positives with a true share
    below `min_share / 2`.
    """
    num_counters = int(4 * _FREQUENCY_ERROR / min_share)
    top_k = int(2 / min_share)
    ids = purchases.select(col("user_id").alias("user"), col("item_id").alias("item"))
    # Merge sketches in two stages so that no task has to read one from every input partition.
    sketches = (
        ids.unpivot([], ids.columns, "kind", "entity_id")
        .filter(filled("entity_id"))
        .withColumn("merge_task", spark_partition_id() % _NUM_MERGE_TASKS)
        .groupBy("kind", "merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(entity_id, {num_counters})").alias("sketch")
        )
        .groupBy("kind")
        .agg(expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"))
    )
    candidates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return sketches.select(
        "kind", candidates.alias("entity_id", "rows_estimate")
    ).filter(
        col("rows_estimate")
        >= global_aggregate(purchases, count("*")) * (0.75 * min_share)
    )
