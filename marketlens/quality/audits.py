"""Referential integrity audits and numeric column profiles for the source tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import filled

# Each entry is (child table, parent table, join key).
FOREIGN_KEYS = (
    ("listings", "units", "listing_id"),
    ("units", "listings", "listing_id"),
    ("units", "cities", "city_id"),
    ("units", "settlement_types", "type_id"),
    ("players", "segments", "segment_id"),
    ("purchases", "players", "user_id"),
    ("purchases", "shop_items", "item_id"),
)

# Numeric columns used by the reports, keyed by table.
MEASURES = {
    "listings": ("days_listed", "price"),
    "units": ("area", "rooms", "balconies", "ceiling_height"),
    "players": ("payer",),
    "purchases": ("amount",),
}


def audit_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting what an inner join would drop. `key` must be unique in `parent`."""
    key_counts = (
        child.groupBy(key)
        .agg(count("*").alias("rows"))
        .join(parent.select(key, lit(True).alias("known")), key, "full")
    )
    row_count = col("rows")
    is_orphan = filled(key) & col("known").isNull()
    return key_counts.agg(
        zeroifnull(F.sum(row_count)).alias("child_rows"),
        zeroifnull(F.sum(when(col(key).isNull(), row_count))).alias("null_keys"),
        zeroifnull(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(row_count.isNull()).alias("unused_parents"),
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `audit_foreign_key` for every foreign key in the source tables."""
    audits = (
        audit_foreign_key(tables[child], tables[parent], key).select(
            lit(f"{child}.{key}").alias("link"), "*"
        )
        for child, parent, key in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, audits)


def profile_measure(df: DataFrame, column: str) -> DataFrame:
    """Return one row profiling the null, zero, negative and extreme values of a numeric column."""
    value = col(column).cast("double")
    return df.agg(
        count("*").alias("table_rows"),
        count_if(value.isNull()).alias("null_values"),
        count_if(value == 0).alias("zero_values"),
        count_if(value < 0).alias("negative_values"),
        count_distinct(column).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("sd_value"),
    )


def profile_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_measure` for every numeric column used by the reports."""
    profiles = (
        profile_measure(tables[table], column).select(
            lit(f"{table}.{column}").alias("measure"), "*"
        )
        for table, columns in MEASURES.items()
        for column in columns
    )
    return reduce(DataFrame.unionByName, profiles)
