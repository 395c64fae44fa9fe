"""Unit (flat) extracts: locations, sizes and layouts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, count_if, stddev_samp

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import denoise, ratio
from marketlens.listings.terms import UNIT_BOUNDS
from marketlens.operators import distributions as dist
from marketlens.operators.joins import lookup_join
from marketlens.operators.outliers import trim_outliers
from marketlens.operators.ranking import keep_largest_groups
from marketlens.operators.selection import around_percentiles
from marketlens.operators.summaries import (
    coefficient_of_variation,
    with_group_aggregates,
)
from marketlens.sources.tables import read_table


def plausible_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers, keeping units strictly within the global percentile bounds."""
    return trim_outliers(read_table(spark, data_dir, "units"), UNIT_BOUNDS)


def located_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join units to their city and settlement type names, dropping unmatched units."""
    return (
        read_table(spark, data_dir, "units")
        .join(read_table(spark, data_dir, "cities"), "city_id")
        .join(read_table(spark, data_dir, "settlement_types"), "type_id")
        .select("listing_id", "city", "settlement_type", "area", "rooms")
    )


def busy_city_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units in the top half of cities by unit count."""
    units = read_table(spark, data_dir, "units")
    top_cities = keep_largest_groups(
        units.groupBy("city_id").count(), "city_id", "count"
    )
    return lookup_join(units, top_cities.select("city_id"), ["city_id"], "inner")


def unit_area_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's area with the mean area of its city."""
    areas = read_table(spark, data_dir, "units").select("listing_id", "city_id", "area")
    return with_group_aggregates(areas, ["city_id"], {"city_area_avg": avg("area")})


def city_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of room and balcony counts per city."""
    return (
        read_table(spark, data_dir, "units")
        .select("city_id", "rooms", "balconies")
        .distinct()
    )


def city_room_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit count and mean area per city and room count."""
    grouped = read_table(spark, data_dir, "units").groupBy("city_id", "rooms")
    return grouped.agg(count("*").alias("units"), avg("area").alias("area_avg"))


def city_room_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per city and room count, with each city's highest frequency."""
    grouped = read_table(spark, data_dir, "units").groupBy("city_id", "rooms")
    max_units = F.max("units").over(Window.partitionBy("city_id"))
    return grouped.agg(count("rooms").alias("units")).withColumn(
        "most_units", max_units
    )


def city_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units and non-null balcony and ceiling height values per city."""
    by_city = read_table(spark, data_dir, "units").groupBy("city_id")
    return by_city.agg(
        count("*").alias("units"),
        count("balconies").alias("with_balconies"),
        count("ceiling_height").alias("with_ceiling_height"),
    )


def city_balcony_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of units with a balcony per city, ignoring nulls."""
    balcony_pct = ratio(count_if(col("balconies") > 0) * 100, count("balconies"), 1)
    by_city = read_table(spark, data_dir, "units").groupBy("city_id")
    return by_city.agg(balcony_pct.cast("double").alias("balcony_pct"))


def city_area_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of area per city."""
    by_city = read_table(spark, data_dir, "units").groupBy("city_id")
    return by_city.agg(
        count("area").alias("measured"), stddev_samp("area").alias("area_sd")
    )


def city_area_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's rounded mean area and the coefficient of variation (%) based on it."""
    mean = bround(denoise(avg("area")))
    by_city = read_table(spark, data_dir, "units").groupBy("city_id")
    return by_city.agg(
        mean.alias("area_mean"),
        coefficient_of_variation("area", mean, 2).alias("area_cv_pct"),
    )


def city_area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st, 50th and 99th percentiles of area per city."""
    units = read_table(spark, data_dir, "units")
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    areas = around_percentiles(units, ["city_id"], ["area"], quantiles.values())
    return areas.groupBy("city_id").agg(
        *(
            dist.discrete("area", quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def typical_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all combinations of the modal room and balcony counts per city and settlement type."""
    keys = ["city_id", "type_id"]
    units = read_table(spark, data_dir, "units")

    def compute_modes(column: str) -> DataFrame:
        counts = dist.value_counts(units.filter(filled(column)), keys, [column])
        return dist.filter_modes(counts, keys).select(*keys, col("value").alias(column))

    return compute_modes("rooms").join(compute_modes("balconies"), keys)
