"""Exact top-k search over sharded vectors, with one ball tree per shard.

Vectors are sharded and stored once, and queries are broadcast in blocks of bounded size. Shards are
searched in waves of increasing size, and each wave reads only its own shards. After each wave, the
current kth score of every query is passed to the next wave as a threshold, so its shards can prune
from the start and return only matches that improve on it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.llm.arrays import Batches, rebatch_by_list_size
from marketlens.llm.search.ball_tree import BallTree
from marketlens.llm.search.blocks import search_by_blocks
from marketlens.llm.search.products import NO_SCORE, to_padded_matrix, select_top_k
from marketlens.llm.sharing import broadcasting
from marketlens.llm.tables import deduplicate_by_id, stored_steps
from marketlens.operators.ranking import top_per_group
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import materialize, release

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_QUERIES_PER_BATCH = 2048
_WAVE_GROWTH_FACTOR = 16
# Shards are never split below this many leaves just to increase parallelism.
_MIN_SHARD_LEAVES = 8


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x). Return null for a null or non-finite vector."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def select_valid_vectors(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per `vec_id` with a `vector` free of nulls, plus any `extra_columns`."""
    vec_id = col("vec_id").cast("bigint")
    vector = col("vector").cast("array<bigint>")
    valid_df = df.filter(filled("vector") & ~exists("vector", isnull))
    return deduplicate_by_id(
        valid_df.select(vec_id, vector, *extra_columns), "vec_id", "vector"
    )


@dataclass(frozen=True)
class InnerProductSearch:
    """Finds each query's top `k` vectors by inner product, breaking ties by smaller id.

    With `skip_own_id`, a query never matches the vector with the same id. A shard holds about
    `shard_components` vector components and a query block about `block_components`, which bounds
    task memory and broadcast size.
    """

    k: int = 10
    skip_own_id: bool = True
    shard_components: int = 1 << 21
    leaf_rows: int = 64
    block_components: int = 1 << 22

    def run(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score`, with up to `k` rows per query.

        Both inputs need a `vec_id` and an integer `vector`. Rows missing either are dropped, and
        duplicate ids keep the row with the greatest vector. Shorter vectors are zero-padded, and
        scores are clamped to the 64-bit range.
        """
        with stored_steps(vectors.sparkSession) as store:
            unsharded = store(select_valid_vectors(vectors))
            num_shards = self._shard_count(unsharded)
            shard_id = pmod(xxhash64("vec_id"), lit(num_shards))
            waves = list(_iter_shard_waves(num_shards))
            wave_start = coalesce(
                *(when(shard_id < wave.stop, wave.start) for wave in waves)
            )
            repartitioned = unsharded.repartitionById(num_shards, shard_id.cast("int"))
            sharded = store(repartitioned.withColumn("wave", wave_start), "wave")
            release(unsharded)
            search = partial(self._search_block, sharded, waves)
            query_size = size("vector") + self.k
            return search_by_blocks(
                select_valid_vectors(queries),
                query_size,
                self.block_components,
                search,
                _RANKED_SCHEMA,
            )

    def _shard_count(self, vectors: DataFrame) -> int:
        num_rows, num_dims = vectors.agg(
            count("*"), zeroifnull(F.max(size("vector")))
        ).first()
        max_useful_shards = num_rows // (self.leaf_rows * _MIN_SHARD_LEAVES)
        parallelism = min(
            get_shuffle_partitions(vectors.sparkSession), max_useful_shards
        )
        return max(
            math.ceil(num_rows * num_dims / self.shard_components), parallelism, 1
        )

    def _search_block(
        self, vectors: DataFrame, waves: Sequence[range], queries: pa.RecordBatch
    ) -> DataFrame:
        spark = vectors.sparkSession
        top_k = self._ranked(spark.createDataFrame([], _MATCH_SCHEMA).limit(0))
        with broadcasting(spark, queries) as queries_bc:
            for wave in waves:
                kth_matches = top_k.filter(col("rank") == self.k).toArrow()
                thresholds = np.full(len(queries), NO_SCORE)
                thresholds[
                    np.searchsorted(queries["vec_id"], kth_matches["query_id"])
                ] = kth_matches["score"]
                matches = self._search_wave(queries_bc, thresholds, vectors, wave)
                prev_top_k, top_k = top_k, materialize(
                    self._ranked(matches.union(top_k.drop("rank")))
                )
                release(prev_top_k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _search_wave(
        self,
        queries_bc: Broadcast,
        thresholds: np.ndarray,
        vectors: DataFrame,
        wave: range,
    ) -> DataFrame:
        shard_size = self.shard_components
        options = (self.k, self.leaf_rows, self.skip_own_id)

        def search_partition(batches: Batches) -> Batches:
            return _search_shards(
                rebatch_by_list_size(batches, "vector", shard_size),
                queries_bc.value,
                thresholds,
                *options
            )

        return vectors.filter(col("wave") == wave.start).mapInArrow(
            search_partition, _MATCH_SCHEMA
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        order_by = [desc("score"), asc("vec_id")]
        return top_per_group(matches, ["query_id"], order_by, self.k, "rank")


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        wave = range(
            start, min(start + max(start * _WAVE_GROWTH_FACTOR, 1), num_shards)
        )
        yield wave
        start = wave.stop


def _search_shards(
    shards: Batches,
    queries: pa.RecordBatch,
    thresholds: np.ndarray,
    k: int,
    leaf_rows: int,
    skip_own_id: bool,
) -> Batches:
    """Yield each query's top `k` matches across `shards`. Runs on executors.

    Each shard's tree is pruned using the kth scores from the shards searched before it.
    """
    query_ids = queries["vec_id"].to_numpy()
    scores = np.full((len(queries), k), NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    for shard in shards:
        tree = BallTree(
            shard["vec_id"].to_numpy(), to_padded_matrix(shard["vector"]), leaf_rows
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            query_slice = slice(start, start + _QUERIES_PER_BATCH)
            shard_scores, shard_vec_ids = tree.search(
                to_padded_matrix(queries["vector"][query_slice]),
                query_ids[query_slice] if skip_own_id else None,
                np.maximum(thresholds[query_slice], scores[query_slice, -1]),
                k,
            )
            scores[query_slice], ids[query_slice] = select_top_k(
                np.hstack([scores[query_slice], shard_scores]),
                np.hstack([ids[query_slice], shard_vec_ids]),
                k,
            )
    has_match = scores > NO_SCORE
    matches = [query_ids[has_match.nonzero()[0]], ids[has_match], scores[has_match]]
    yield pa.record_batch(matches, ["query_id", "vec_id", "score"])
