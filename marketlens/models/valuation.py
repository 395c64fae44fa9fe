"""Asking price and quick-close models, trained on earlier listings and applied to later ones."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, datediff, exp, lit, ln, month, sin, when

from marketlens.functions.numbers import clamp
from marketlens.listings.terms import PLAUSIBLE_UNIT_PRICES, filter_plausible_prices
from marketlens.models.fitting import (
    REG_PARAM,
    build_feature_vector,
    fit_target_encoding,
    with_probability,
)
from marketlens.operators.joins import join_null_safe
from marketlens.sources.scratch import materialize

_LOCATION_KEYS = ("city_id", "type_id")
_LOCATION_PRIOR_ROWS = 2
# Values outside these bounds are data entry errors, which would otherwise dominate a linear model.
_CEILING_RANGE = (2.0, 5.0)
_MAX_ROOMS = 6


def predict_prices(
    listings: DataFrame, units: DataFrame, first_scored: date = date(2018, 7, 1)
) -> DataFrame:
    """Predict the price of each listing published on or after `first_scored`.

    The model is a linear regression of log unit price on location, size, layout, trend and season,
    trained only on earlier listings.
    """
    train_df, test_df = _train_test_split(
        filter_plausible_prices(listings, units), first_scored
    )
    if train_df.isEmpty():
        predicted_price = lit(None).cast("double")
    else:
        feature_vector = build_feature_vector(_apartment_features(first_scored))
        labelled_df = train_df.select(
            feature_vector.alias("features"), ln("unit_price").alias("label")
        )
        model = LinearRegression(solver="normal", regParam=REG_PARAM).fit(labelled_df)
        test_df = model.transform(test_df.withColumn("features", feature_vector))
        predicted_price = col("area") * clamp(exp("prediction"), *PLAUSIBLE_UNIT_PRICES)
    return test_df.select(
        "listing_id", "price", predicted_price.alias("predicted_price")
    )


def predict_quick_closes(
    listings: DataFrame, units: DataFrame, year: int = 2018, days: int = 90
) -> DataFrame:
    """Predict the probability that each listing published in `year` is removed within `days`.

    The model is trained on earlier years. Its features include both the asking price and the price
    model's predictors, so it can distinguish an underpriced listing from a low-priced location.
    """
    first_scored = date(year, 1, 1)
    labelled_df = (
        filter_plausible_prices(listings, units)
        .filter(col("published_on") <= date(year, 12, 31))
        .withColumn("closed_quickly", when(col("days_listed") <= days, 1).otherwise(0))
    )
    train_df, test_df = _train_test_split(labelled_df, first_scored)
    features = [*_apartment_features(first_scored), ln("unit_price")]
    return with_probability(test_df, train_df, features, "closed_quickly").select(
        "listing_id", "closed_quickly", "probability"
    )


def _train_test_split(
    apartments: DataFrame, first_scored: date
) -> tuple[DataFrame, DataFrame]:
    """Split listings at `first_scored`, adding location target encodings fitted on the training set."""
    apartments = encoded_df = materialize(apartments)
    is_train = col("published_on") < first_scored
    for key in _LOCATION_KEYS:
        encoding = fit_target_encoding(
            apartments.filter(is_train), key, ln("unit_price"), _LOCATION_PRIOR_ROWS
        )
        encoded_df = join_null_safe(encoded_df, encoding, [key], "left")
    return encoded_df.filter(is_train), encoded_df.filter(~is_train)


def _apartment_features(reference_date: date) -> list[Column]:
    rooms = col("rooms")
    balconies = col("balconies")
    ceiling = col("ceiling_height")
    layout_features = [
        clamp(rooms, 0, _MAX_ROOMS),
        clamp(balconies, 0, _MAX_ROOMS),
        when(ceiling.between(*_CEILING_RANGE), ceiling),
    ]
    month_angle = month("published_on") * (math.tau / 12)
    return [
        *(col(f"{key}_effect") for key in _LOCATION_KEYS),
        col("city_id_share"),
        ln("area"),
        rooms == 0,
        *layout_features,
        *(feature.isNull() for feature in layout_features),
        datediff("published_on", lit(reference_date)),
        *(
            trig_fn(month_angle * harmonic)
            for trig_fn in (sin, cos)
            for harmonic in (1, 2)
        ),
    ]
