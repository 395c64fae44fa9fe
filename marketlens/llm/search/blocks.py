"""Run any number of queries against a table without shuffling that table.

Queries are split into blocks small enough to broadcast, so neither side is shuffled once per
partition of the other.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from marketlens.functions.numbers import whole_quotient
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.sequences import with_running_total
from marketlens.sources.scratch import Store, scratch_tables


def search_by_blocks(
    queries: DataFrame,
    row_size: Column,
    block_size: int,
    search_fn: Callable[[pa.RecordBatch], DataFrame],
    schema: str,
) -> DataFrame:
    """Call `search_fn` on each block of `queries` and union the results.

    `search_fn` must return a scratch table matching `schema`. The first column of `queries` must be
    a unique id, by which each block is sorted. `row_size` must be positive, and its sum over a
    block, excluding the last row, is less than `block_size`.
    """
    with scratch_tables() as store:
        blocks = (
            block.toArrow()
            for block in _iter_query_blocks(store(queries), row_size, block_size, store)
        )
        sorted_blocks = (
            block.sort_by(queries.columns[0]).combine_chunks() for block in blocks
        )
        result_dfs = [
            search_fn(block.to_batches()[0]) for block in sorted_blocks if len(block)
        ]
    if not result_dfs:
        return queries.sparkSession.createDataFrame([], schema).limit(0)
    return reduce(DataFrame.union, result_dfs)


def _iter_query_blocks(
    queries: DataFrame, row_size: Column, block_size: int, store: Store
) -> Iterator[DataFrame]:
    [total_size] = queries.agg(zeroifnull(F.sum(row_size))).first()
    if total_size <= block_size:
        yield queries
        return
    ordered_by_id = build_ordered_groups(queries, [], queries.columns[:1])
    block_col = whole_quotient(col("_filled") - row_size, lit(block_size)).alias(
        "_block"
    )
    running_total_df = with_running_total(ordered_by_id, row_size, "_filled", "_total")
    blocks_df = store(running_total_df.select(*queries.columns, block_col), "_block")
    for block_id in range((total_size - 1) // block_size + 1):
        yield blocks_df.filter(col("_block") == block_id).drop("_block")
