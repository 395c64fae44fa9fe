"""Survival model of the factors that affect a listing's time on market."""

import numpy as np
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, ln, map_from_arrays

from marketlens.functions.conditions import filled
from marketlens.listings.terms import CORE_REGION, days_observed, is_closed
from marketlens.models.fitting import build_feature_vector
from marketlens.sources.scratch import materialize

# The baseline apartment, outside the core city, that `base_days` refers to.
_BASE_UNIT_PRICE = 100_000
_BASE_AREA = 50
# MLlib does not report whether an AFT fit reached `maxIter`, so let it run until convergence.
_NO_LIMIT = 2**31 - 1
# Well above the floating-point error of a likelihood summed over billions of rows.
_TOLERANCE = 1e-10


def fit_duration_model(sample: DataFrame, listings: DataFrame) -> DataFrame:
    """Fit a Weibull model of days on market, treating open listings as censored.

    `base_days` is the time scale of the baseline apartment and `shape` is the Weibull shape. The
    other terms multiply the time scale: `core` for an apartment in the core city, `unit_price` and
    `area` per unit increase in their logarithm. The estimates are null if no listing has closed.
    """
    features = {
        "unit_price": ln(col("unit_price") / _BASE_UNIT_PRICE),
        "area": ln(col("area") / _BASE_AREA),
        "core": col("region") == CORE_REGION,
    }
    train_df = materialize(
        sample.filter((col("area") > 0) & filled("published_on"))
        .select(
            build_feature_vector(features.values()).alias("features"),
            days_observed(listings).alias("days"),
            is_closed().cast("double").alias("ended"),
        )
        .filter(col("days") > 0)
    )
    num_listings, num_closed = train_df.agg(count("*"), F.sum("ended")).first()
    terms = ["base_days", *features, "shape"]
    estimates = _fit_weibull(train_df) if num_closed else [None] * len(terms)
    estimate_by_term = map_from_arrays(lit(terms), lit(estimates).cast("array<double>"))
    return sample.sparkSession.range(1, numPartitions=1).select(
        explode(estimate_by_term).alias("term", "estimate"),
        lit(num_listings).cast("bigint").alias("listings"),
    )


def _fit_weibull(train_df: DataFrame) -> list[float | None]:
    regression = AFTSurvivalRegression(
        labelCol="days", censorCol="ended", maxIter=_NO_LIMIT, tol=_TOLERANCE
    )
    model = regression.fit(train_df)
    with np.errstate(over="ignore", divide="ignore"):
        estimates = [
            *np.exp([model.intercept, *model.coefficients]),
            np.reciprocal(model.scale),
        ]
    return [
        float(estimate) if np.isfinite(estimate) else None for estimate in estimates
    ]
