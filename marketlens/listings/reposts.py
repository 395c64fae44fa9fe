"""Near-duplicate detection for listings that are reposts of the same flat.

Two listings with identical unit attributes are linked if their dates and prices are within the
thresholds. To avoid pairwise comparison, listings are bucketed into a grid whose cells are small
enough that all listings in a cell are linked. Only neighbouring cells are compared, using their
daily minimum and maximum prices. The graph for one set of attributes therefore has at most one node
per period (a month by default) and price band, regardless of how many listings share them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    every,
    explode,
    floor,
    least,
    ln,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from marketlens.functions.conditions import filled
from marketlens.listings.terms import is_closed, removed_on
from marketlens.operators.graphs import connected_components
from marketlens.operators.joins import lookup_join
from marketlens.sources.scratch import materialize

_MATCH_COLUMNS = ["city_id", "area", "rooms", "ceiling_height"]
_CELL_KEY_COLUMNS = [*_MATCH_COLUMNS, "band", "period"]
# Prevents rounding error in the logarithm from misplacing a price at a band boundary.
_EPSILON = 1e-9


@dataclass(frozen=True)
class RepostThresholds:
    """Maximum difference between two linked listings, in days and in percent of the lower price."""

    days: int = 30
    price_pct: int = 2

    def period(self, day: Column) -> Column:
        """Return a date's bucket index. Any two dates in a bucket are within `days`."""
        return floor(unix_date(day) / (self.days + 1))

    def band(self, price: Column) -> Column:
        """Return a price's bucket index. Any two prices in a bucket are within `price_pct`."""
        return floor(ln(price) / (math.log1p(self.price_pct / 100) - _EPSILON))


DEFAULT_REPOST_THRESHOLDS = RepostThresholds()


def find_repost_groups(
    listings: DataFrame,
    units: DataFrame,
    thresholds: RepostThresholds = DEFAULT_REPOST_THRESHOLDS,
) -> DataFrame:
    """Return one row per linked listing, with its group's minimum ID, size and earliest date."""
    bucketed_df = materialize(
        listings.join(units, "listing_id")
        .filter((col("price") > 0) & filled("published_on", *_MATCH_COLUMNS))
        .withColumn("band", thresholds.band(col("price")))
        .withColumn("period", thresholds.period(col("published_on")))
        .select("listing_id", "published_on", "price", *_CELL_KEY_COLUMNS)
    )
    daily_df = materialize(
        bucketed_df.groupBy(*_CELL_KEY_COLUMNS, "published_on")
        .agg(
            count("*").alias("adverts"),
            F.min("listing_id").alias("first_id"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .withColumn(
            "node", F.min("first_id").over(Window.partitionBy(*_CELL_KEY_COLUMNS))
        )
    )
    group_window = Window.partitionBy(coalesce("component", "node"))
    group_columns = {
        "group_id": F.min("node").over(group_window),
        "group_size": F.sum("adverts").over(group_window),
        "first_published_on": F.min("first_day").over(group_window),
    }
    linked_cells_df = materialize(
        daily_df.groupBy(*_CELL_KEY_COLUMNS, "node")
        .agg(
            F.sum("adverts").alias("adverts"), F.min("published_on").alias("first_day")
        )
        .join(
            connected_components(materialize(_find_linked_cells(daily_df, thresholds))),
            "node",
            "left",
        )
        .filter(filled("component") | (col("adverts") > 1))
        .withColumns(group_columns)
        .select(*_CELL_KEY_COLUMNS, *group_columns)
    )
    return lookup_join(bucketed_df, linked_cells_df, _CELL_KEY_COLUMNS, "inner").select(
        "listing_id", *group_columns
    )


def merge_reposts(listings: DataFrame, repost_groups: DataFrame) -> DataFrame:
    """Merge listings into one row per flat, using the output of `find_repost_groups`.

    A flat is identified by its minimum listing ID and stays on the market while any of its listings
    is open. Non-positive prices are ignored. Dates that are missing or derived from a negative
    `days_listed` are null, as is any time on market that depends on them.
    """
    sort_key = when(col("price") > 0, struct("published_on", "listing_id"))
    removal_date = when(col("days_listed") >= 0, removed_on())
    return (
        listings.join(
            repost_groups.select("listing_id", "group_id"), "listing_id", "left"
        )
        .groupBy(coalesce("group_id", "listing_id").alias("flat_id"))
        .agg(
            count("*").alias("adverts"),
            min_by("price", sort_key).alias("first_price"),
            max_by("price", sort_key).alias("last_price"),
            F.min("published_on").alias("first_published_on"),
            when(every(is_closed()), F.max(removal_date)).alias("last_removed_on"),
        )
        .withColumn("days_on_market", datediff("last_removed_on", "first_published_on"))
    )


def _find_linked_cells(daily_df: DataFrame, thresholds: RepostThresholds) -> DataFrame:
    """Return edges between cells with linked listings, from the lower (band, period) cell."""
    day = col("published_on")
    cell_position = struct("band", "period")
    limit_pct = 100 + thresholds.price_pct
    max_band = thresholds.band(col("highest") * (limit_pct / 100 + _EPSILON))
    candidate_periods = sequence(col("period") - 1, col("period") + 1)
    # Cap the range: the price limit can overflow to infinity, and a link skips at most one band.
    candidate_bands = sequence("band", least(max_band, col("band") + 2))
    probes_df = (
        daily_df.withColumn("own_place", cell_position)
        .withColumn("band", explode(candidate_bands))
        .withColumn("period", explode(candidate_periods))
        .filter(cell_position > col("own_place"))
        .select(
            *_CELL_KEY_COLUMNS,
            col("node").alias("source"),
            day.alias("source_day"),
            "highest"
        )
    )
    return (
        probes_df.join(
            daily_df.select(
                *_CELL_KEY_COLUMNS, col("node").alias("target"), day, "lowest"
            ),
            _CELL_KEY_COLUMNS,
        )
        .filter(F.abs(datediff(day, "source_day")) <= thresholds.days)
        .filter(col("lowest") * 100 <= col("highest") * limit_pct)
        .select(xxhash64(*_MATCH_COLUMNS).alias("block"), "source", "target")
        .distinct()
    )
