"""The cleaned sample of town listings shared by the market reports."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from marketlens.functions.conditions import all_of, validate_range
from marketlens.functions.dates import in_years
from marketlens.functions.labels import recode
from marketlens.functions.numbers import unit_price
from marketlens.listings.terms import (
    CORE_REGION,
    DURATION_RANGES,
    OUTER_REGION,
    PLAUSIBLE_UNIT_PRICES,
    STUDY_YEARS,
    UNIT_BOUNDS,
    duration_class,
    is_closed,
)
from marketlens.operators.outliers import PercentileBound, within_bounds
from marketlens.sources.tables import MARKET_TABLES, read_tables


@dataclass(frozen=True)
class Market:
    """The four source tables of the property market dataset."""

    listings: DataFrame
    units: DataFrame
    cities: DataFrame
    settlement_types: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None
    ) -> "Market":
        """Read the tables with their declared schemas, filtering listings to `years` if given."""
        return cls(**read_tables(spark, data_dir, MARKET_TABLES, years))


@dataclass(frozen=True)
class SampleRules:
    """Filtering and labelling rules for the sample. Names must match exactly."""

    core_city: str = "Port Velmora"
    settlement_type: str = "town"
    unit_price_step: int = 100
    unit_prices: tuple[int, int] = PLAUSIBLE_UNIT_PRICES
    bounds: Sequence[PercentileBound] = UNIT_BOUNDS
    durations: Mapping[str, tuple[float, float]] = field(
        default_factory=DURATION_RANGES.copy
    )

    def __post_init__(self) -> None:
        validate_range("unit prices", *self.unit_prices)


DEFAULT_RULES = SampleRules()


def build_sample(market: Market, rules: SampleRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per valid town listing, open or closed, with region, duration and unit price."""
    return (
        _join_market_tables(market, rules)
        .filter(all_of(_build_cleaning_filters(market, rules).values()))
        .select(
            "listing_id",
            "city",
            recode(col("city"), {rules.core_city: CORE_REGION}, OUTER_REGION).alias(
                "region"
            ),
            "published_on",
            "days_listed",
            duration_class(rules.durations).alias("duration"),
            "area",
            "rooms",
            "balconies",
            "unit_price",
        )
    )


def build_sample_funnel(
    market: Market,
    rules: SampleRules = DEFAULT_RULES,
    years: tuple[int, int] = STUDY_YEARS,
) -> DataFrame:
    """Count the rows remaining after each cleaning filter and the two report-level filters."""
    filters = {
        "units": lit(True),
        **_build_cleaning_filters(market, rules),
        "closed": is_closed(),
        "in_years": in_years(col("published_on"), *years),
    }
    stages = list(filters)
    cumulative_filters = accumulate(filters.values(), operator.and_)
    counts_df = (
        _join_market_tables(market, rules)
        .agg(*map(count_if, cumulative_filters))
        .toDF(*stages)
    )
    stage_structs = (
        struct(
            lit(step).alias("step"),
            lit(stage).alias("stage"),
            col(stage).alias("remaining"),
            (col(previous_stage) - col(stage)).alias("dropped"),
        )
        for step, (previous_stage, stage) in enumerate(
            zip([stages[0], *stages], stages), 1
        )
    )
    return counts_df.select(inline(array(*stage_structs)))


def _join_market_tables(market: Market, rules: SampleRules) -> DataFrame:
    """Left-join units to the other tables. Filtering on a match makes Spark plan an inner join."""
    cities = market.cities.withColumn("found_city", col("city_id"))
    listings = market.listings.withColumn("found_listing", col("listing_id"))
    return (
        market.units.join(cities, "city_id", "left")
        .join(market.settlement_types, "type_id", "left")
        .join(listings, "listing_id", "left")
        .withColumn(
            "unit_price", unit_price(col("price"), col("area"), rules.unit_price_step)
        )
    )


def _build_cleaning_filters(market: Market, rules: SampleRules) -> dict[str, Column]:
    is_town = col("settlement_type") == rules.settlement_type
    return {
        "trimmed": within_bounds(market.units, rules.bounds),
        "in_towns": col("found_city").isNotNull() & is_town,
        "advertised": col("found_listing").isNotNull(),
        "in_price_range": col("unit_price").between(*rules.unit_prices),
    }
