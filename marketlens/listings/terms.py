"""Business definitions shared by all property market jobs."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, try_divide

from marketlens.functions.dates import add_days
from marketlens.functions.labels import bucket
from marketlens.operators.outliers import PercentileBound
from marketlens.operators.summaries import global_aggregate

CORE_REGION = "core"
OUTER_REGION = "outer"

# The first and last years with complete data.
STUDY_YEARS = (2015, 2018)

# The top fraction of outer-region towns, by listing count, included in the scorecard.
TOWN_SHARE = 0.5

# Prices per square metre outside this inclusive range are treated as data entry errors.
PLAUSIBLE_UNIT_PRICES = (20_000, 340_000)

# Unit measurements at or beyond these percentiles are treated as outliers.
UNIT_BOUNDS = (
    PercentileBound("area", 0.99, keep_null=False),
    PercentileBound("rooms", 0.99),
    PercentileBound("balconies", 0.99),
    PercentileBound("ceiling_height", 0.99),
    PercentileBound("ceiling_height", 0.01, upper=False),
)

# Duration classes as inclusive ranges of days on market, and the fallback label for other values.
DURATION_RANGES = {
    "month": (-math.inf, 30),
    "quarter": (31, 90),
    "half_year": (91, 180),
}
LONGER_DURATION_LABEL = "longer"


def is_closed() -> Column:
    """Return whether a listing has been taken off the market."""
    return col("days_listed").isNotNull()


def is_delete() -> Column:
    """Return whether a change feed row is a delete. All other change types are upserts."""
    return col("change_type") == "delete"


def removed_on() -> Column:
    """Return the date a listing was taken off the market, or null if it is still open."""
    return add_days(col("published_on"), col("days_listed"))


def duration_class(
    durations: Mapping[str, tuple[float, float]] = DURATION_RANGES,
) -> Column:
    """Return a listing's duration class. Open listings and unmatched values are labelled longer."""
    return bucket(col("days_listed"), durations, LONGER_DURATION_LABEL)


def days_observed(listings: DataFrame) -> Column:
    """Return days on market, counting open listings up to the latest publication in `listings`."""
    days_open = datediff(
        global_aggregate(listings, F.max("published_on")), "published_on"
    )
    return coalesce("days_listed", days_open)


def join_unit_prices(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Join listings to units with a positive area and add the unrounded `unit_price`."""
    return listings.join(units.filter(col("area") > 0), "listing_id").withColumn(
        "unit_price", try_divide("price", "area")
    )


def filter_plausible_prices(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Return the rows of `join_unit_prices` whose unit price is within `PLAUSIBLE_UNIT_PRICES`."""
    is_plausible = col("unit_price").between(*PLAUSIBLE_UNIT_PRICES)
    return join_unit_prices(listings, units).filter(is_plausible)
