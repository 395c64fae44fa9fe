"""Null-safe and skew-aware equi-joins."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from marketlens.functions.conditions import all_of
from marketlens.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 50_000

_SALT_COLUMN = "_salt"
_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_ROWS = 20
# Hot keys are salted so that no salt holds more than this fraction of an average partition.
_PARTITION_FILL_FACTOR = 0.25
# The Bloom filter is stored as a table of blocks of 64-bit words, at most 16 MB in total.
_BLOCK_WORDS = 16
_MAX_BLOCKS = 1 << 17
_BITS_PER_KEY = (2, 16)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns of `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def is_broadcastable(rows: int) -> bool:
    """Return whether a narrow table with this row count is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to `df` if its row count, `rows`, is within the broadcast limit."""
    return broadcast(df) if is_broadcastable(rows) else df


def screen(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the `keys` in `build_df`.

    Uses a broadcast single-hash Bloom filter, so a join only has to shuffle the possible matches.
    All rows count as possible matches if `build_df` is small enough to broadcast, has too many
    keys for the filter, or has different key types. Both inputs should be stored tables.
    """
    num_keys = build_df.count()
    block_bits = 64 * _BLOCK_WORDS
    min_blocks, target_blocks = (
        math.ceil(num_keys * bits / block_bits) for bits in _BITS_PER_KEY
    )
    key_types_match = rows.select(*keys).dtypes == build_df.select(*keys).dtypes
    if is_broadcastable(num_keys) or min_blocks > _MAX_BLOCKS or not key_types_match:
        return rows, rows.limit(0)

    key_hash = xxhash64(*keys)
    bit = pmod(key_hash, lit(64)).cast("int")
    word = pmod(shiftright(key_hash, 8), lit(_BLOCK_WORDS)).cast("int")
    block = pmod(shiftright(key_hash, 16), lit(min(target_blocks, _MAX_BLOCKS)))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    words = (bit_or(when(word == i, mask).otherwise(0)) for i in range(_BLOCK_WORDS))
    bloom_filter = build_df.groupBy(block.alias("_block")).agg(
        array(*words).alias("_words")
    )
    joined = rows.join(broadcast(bloom_filter), block == col("_block"), "left")
    is_set = zeroifnull(getbit(get("_words", word), bit)) == 1
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: str | None = None,
) -> DataFrame:
    """Null-safe join `rows` to `lookup_df`, which must be unique on `keys`.

    A small `lookup_df` is broadcast, so it should be narrow. Otherwise both sides may be shuffled,
    so each hot key is salted in proportion to its row count and its lookup row is replicated per
    salt. Both inputs are then read twice, unless `sizes` names a column of `lookup_df` holding
    each key's row count in `rows`. `how` is "left" or "inner".
    """
    if is_broadcastable(lookup_df.count()):
        return join_null_safe(rows, broadcast(lookup_df), keys, how)

    # Equal keys only hash to the same value if their types match.
    aligned = lookup_df.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    key_counts = (
        aligned.select(xxhash64(*keys), sizes)
        if sizes
        else _sample_key_counts(rows, keys)
    )
    num_salts = _salt_counts(key_counts.toDF("fingerprint", "size"), keys)
    # Include the partition id in the hash so that exact duplicates are distributed too.
    salted = rows.withColumn(
        _SALT_COLUMN, pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = aligned.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _sample_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
    )


def _salt_counts(sizes: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for each row's key, as a power of two.

    This affects partition balance only, never results. Only keys that exceed the partition fill
    factor get multiple salts, so there are at most four hot keys per shuffle partition.
    """
    num_slots = get_shuffle_partitions(sizes.sparkSession) / _PARTITION_FILL_FACTOR
    required_salts = col("size") * num_slots / sizes.agg(F.sum("size")).scalar()
    hot_keys = sizes.filter((col("size") >= _MIN_HOT_KEY_ROWS) & (required_salts > 1))
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_salts in hot_keys.select("fingerprint", required_salts).collect():
        hashes_by_salt_count[2 ** math.ceil(math.log2(num_salts))].append(key_hash)
    cases = (
        when(xxhash64(*keys).isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))
