"""Exact distinct counts, using bitmap aggregation when IDs are dense enough."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_distinct,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

# A bitmap takes 4 KB before compression. Below this many IDs, shuffling them individually is cheaper.
MIN_IDS_PER_BITMAP = 16


def count_distinct_by_group(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null values per group. `columns` maps output names to input columns.

    Each task sets one bit per ID in bitmaps covering 32,768 consecutive IDs, and only the bitmaps
    are shuffled. A large group is distributed across tasks by bitmap bucket. Non-integer or sparse
    IDs fall back to `count_distinct`. An initial pass over `rows`, which shuffles no rows, estimates
    the density.
    """
    if all(
        isinstance(rows.schema[name].dataType, IntegralType)
        for name in columns.values()
    ):
        ids = array(*(col(column).cast("bigint") for column in columns.values()))
        exploded_df = rows.select(*keys, posexplode(ids).alias("_column", "_id"))
        bitmap_keys = [*keys, "_column", bitmap_bucket_number("_id")]
        if _is_dense_enough_for_bitmaps(exploded_df, bitmap_keys):
            bit_count = bitmap_count(bitmap_construct_agg(bitmap_bit_position("_id")))
            counts = (
                zeroifnull(F.sum(when(col("_column") == index, col("_bits")))).alias(
                    name
                )
                for index, name in enumerate(columns)
            )
            return (
                exploded_df.groupBy(*bitmap_keys)
                .agg(bit_count.alias("_bits"))
                .groupBy(*keys)
                .agg(*counts)
            )
    counts = (count_distinct(column).alias(name) for name, column in columns.items())
    return rows.groupBy(*keys).agg(*counts)


def _is_dense_enough_for_bitmaps(
    ids: DataFrame, bitmap_keys: Sequence[Column | str]
) -> bool:
    bitmap_hashes = ids.select(
        xxhash64(spark_partition_id(), *bitmap_keys).alias("bitmap")
    )
    num_rows, num_bitmaps = bitmap_hashes.agg(
        count("*"), approx_count_distinct("bitmap")
    ).first()
    return num_rows >= MIN_IDS_PER_BITMAP * num_bitmaps
