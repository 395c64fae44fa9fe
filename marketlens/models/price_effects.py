"""Estimate city, year and season effects on prices with exact least squares.

Log unit price is modelled as the sum of three fixed effects. Demeaning every column within its
city eliminates the high-cardinality city effects from the normal equations. This leaves one
equation per year and calendar month, which is aggregated in Spark and solved with NumPy.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, exp, explode, lit, ln

from marketlens.functions.conditions import filled
from marketlens.listings.terms import filter_plausible_prices
from marketlens.sources.scratch import materialize

_CALENDAR_FACTORS = ["year", "month"]
_LEVEL_KEYS = ["factor", "level_id"]
_OTHER_LEVEL_KEYS = ["other_factor", "other_level_id"]
# Eigenvalues of the scaled matrix below this are treated as zero (directions not identified by the data).
_SINGULAR_TOLERANCE = 1e-10


def estimate_price_effects(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Return a price `multiplier` for each city, year and month.

    The year multipliers are normalized to a product of 1, as are the month multipliers.
    """
    city_month_stats = materialize(
        filter_plausible_prices(listings, units)
        .where(filled("city_id", "published_on"))
        .withColumns({"year": F.year("published_on"), "month": F.month("published_on")})
        .groupBy("city_id", *_CALENDAR_FACTORS)
        .agg(count("*").alias("listings"), F.sum(ln("unit_price")).alias("log_sum"))
    )
    city_window = Window.partitionBy("city_id", "factor")
    city_levels = materialize(
        city_month_stats.unpivot(
            ["city_id", "listings", "log_sum"], _CALENDAR_FACTORS, *_LEVEL_KEYS
        )
        .groupBy("city_id", *_LEVEL_KEYS)
        .agg(F.sum("listings").alias("listings"), F.sum("log_sum").alias("log_sum"))
        .withColumn("city_listings", F.sum("listings").over(city_window))
        .withColumn(
            "city_mean", F.sum("log_sum").over(city_window) / col("city_listings")
        )
    )
    calendar_effects = _fit_calendar_effects(city_month_stats, city_levels)
    mean_calendar_effect = F.sum(col("effect") * col("listings") / col("city_listings"))
    city_effects = (
        city_levels.join(calendar_effects.drop("listings"), _LEVEL_KEYS)
        .groupBy(lit("city").alias("factor"), col("city_id").alias("level_id"))
        .agg(
            F.max("city_listings").alias("listings"),
            (F.max("city_mean") - mean_calendar_effect).alias("effect"),
        )
    )
    return city_effects.unionByName(calendar_effects).select(
        *_LEVEL_KEYS, "listings", exp("effect").alias("multiplier")
    )


def _fit_calendar_effects(
    city_month_stats: DataFrame, city_levels: DataFrame
) -> DataFrame:
    """Return the `listings` count and `effect` of each year and month. Effects sum to 0 per factor."""
    deviation = col("log_sum") - col("listings") * col("city_mean")
    levels = (
        city_levels.groupBy(*_LEVEL_KEYS)
        .agg(F.sum("listings").alias("listings"), F.sum(deviation).alias("deviation"))
        .toPandas()
    )
    level_index = {
        level: i for i, level in enumerate(zip(levels["factor"], levels["level_id"]))
    }
    matrix = np.zeros((len(levels), len(levels)))
    for entry in _build_normal_matrix(city_month_stats, city_levels).collect():
        row_index = level_index[entry.factor, entry.level_id]
        matrix[row_index, level_index[entry.other_factor, entry.other_level_id]] = (
            entry.weight
        )

    rhs = levels["deviation"].to_numpy()
    level_counts = levels["listings"].to_numpy()
    effects = pd.Series(_solve_normal_equations(matrix, rhs, level_counts))
    levels["effect"] = effects - effects.groupby(levels["factor"]).transform("mean")
    return city_month_stats.sparkSession.createDataFrame(
        levels.drop(columns="deviation"),
        "factor string, level_id bigint, listings bigint, effect double",
    )


def _build_normal_matrix(
    city_month_stats: DataFrame, city_levels: DataFrame
) -> DataFrame:
    """Build the normal matrix: level co-occurrence counts minus their expected counts within cities."""
    year, month = col("year"), col("month")
    level_by_factor = create_map(lit("year"), year, lit("month"), month)
    observed = city_month_stats.select(
        explode(level_by_factor).alias(*_LEVEL_KEYS),
        explode(level_by_factor).alias(*_OTHER_LEVEL_KEYS),
        col("listings").alias("weight"),
    )
    other_levels = city_levels.select("city_id", *_LEVEL_KEYS, "listings")
    expected = city_levels.join(
        other_levels.toDF("city_id", *_OTHER_LEVEL_KEYS, "others"), "city_id"
    ).select(
        *_LEVEL_KEYS,
        *_OTHER_LEVEL_KEYS,
        (-col("listings") / col("city_listings") * col("others")).alias("weight"),
    )
    entries = observed.unionByName(expected).groupBy(*_LEVEL_KEYS, *_OTHER_LEVEL_KEYS)
    return entries.agg(F.sum("weight").alias("weight"))


def _solve_normal_equations(
    matrix: np.ndarray, rhs: np.ndarray, level_counts: np.ndarray
) -> np.ndarray:
    """Solve singular normal equations by pseudoinverse, scaled to preserve precision for rare levels."""
    scale = 1 / np.sqrt(level_counts)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    is_nonzero = eigenvalues > _SINGULAR_TOLERANCE
    basis = eigenvectors[:, is_nonzero]
    return scale * (basis @ (basis.T @ (scale * rhs) / eigenvalues[is_nonzero]))
