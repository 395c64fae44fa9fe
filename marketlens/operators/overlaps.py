"""All-pairs set intersection sizes, computed by block matrix multiplication."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_row_number
from marketlens.sources.scratch import materialize

# Limits the rows per task and keeps the counts exact in float32.
_MEMBERS_PER_SHARD = 8192


def compute_set_overlaps(
    df: DataFrame,
    set_col: str,
    member_col: str,
    min_shared: int,
    block_size: int = 1024,
) -> DataFrame:
    """Return the pairs of sets with at least `min_shared` members in common.

    `df` holds non-null memberships and may contain duplicates. The result has `set_a` < `set_b`,
    their `size_a` and `size_b`, the `shared` count, and the total number of distinct `members`.

    The counts are the product of the membership matrix with its transpose. The matrix is
    partitioned into blocks of sets and shards of members, and each task multiplies tiles of bounded
    size. A member of many sets therefore costs one row per pair of blocks, not per pair of sets.
    """
    memberships = materialize(
        df.select(set_col, member_col).toDF("set", "member").distinct()
    )
    set_sizes = memberships.groupBy("set").agg(count("*").alias("size"))
    eligible_sets = materialize(set_sizes.filter(col("size") >= min_shared))
    indexed_sets = materialize(
        with_row_number(
            build_ordered_groups(eligible_sets, [], [-col("size"), "set"])
        ).select("set", "size", (col("position") - 1).alias("index"))
    )
    member_blocks = materialize(
        memberships.join(indexed_sets, "set")
        .groupBy("member", floor(col("index") / block_size).alias("block"))
        .agg(collect_list("index").alias("indexes"))
    )
    num_members = memberships.select("member").distinct().count()
    num_shards = num_members // _MEMBERS_PER_SHARD + 1
    overlap_counts = (
        member_blocks.toDF("member", "block_a", "indexes_a")
        .join(member_blocks.toDF("member", "block_b", "indexes_b"), "member")
        .filter(col("block_a") <= col("block_b"))
        .withColumn("shard", pmod(xxhash64("member"), lit(num_shards)))
        .groupBy("block_a", "block_b", "shard")
        .applyInArrow(
            _make_tile_product_udf(), "index_a bigint, index_b bigint, shared bigint"
        )
        .groupBy("index_a", "index_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    set_lookup = indexed_sets.select("index", struct("set", "size"))
    first = least("a", "b")
    second = greatest("a", "b")
    return (
        overlap_counts.join(set_lookup.toDF("index_a", "a"), "index_a")
        .join(set_lookup.toDF("index_b", "b"), "index_b")
        .select(first["set"], second["set"], first["size"], second["size"], "shared")
        .toDF("set_a", "set_b", "size_a", "size_b", "shared")
        .withColumn("members", lit(num_members).cast("bigint"))
    )


def _make_tile_product_udf() -> Callable[[pa.Table], pa.Table]:
    """Build the UDF as a closure, pickled by value so executors need not import this package."""

    def build_matrix(tile: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
        index_lists = tile[f"indexes_{side}"].combine_chunks()
        indexes, columns = np.unique(
            index_lists.flatten().to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(index_lists), len(indexes)), dtype=np.float32)
        matrix[index_lists.value_parent_indices().to_numpy(), columns] = 1
        return indexes, matrix

    def multiply(tile: pa.Table) -> pa.Table:
        (indexes_a, matrix_a), (indexes_b, matrix_b) = build_matrix(
            tile, "a"
        ), build_matrix(tile, "b")
        counts = (matrix_a.T @ matrix_b).astype(np.int64)
        a, b = np.nonzero(counts * np.less.outer(indexes_a, indexes_b))
        return pa.table(
            {"index_a": indexes_a[a], "index_b": indexes_b[b], "shared": counts[a, b]}
        )

    return multiply
