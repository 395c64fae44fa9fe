"""Hard-negative mining using a secondary sort.

Each task scores its partition against a block of anchors. The first pass finds each anchor's
positives. The second encodes candidate pairs as composite keys (anchor, descending score, id),
which the shuffle sorts. A single scan of the sorted keys opens a score window at each positive and
fills it with the negatives that follow. An anchor's pairs are never collected in memory, and each
task emits only a few of them, even if the table is heavily skewed towards one label or vector.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, size

from marketlens.functions.conditions import filled
from marketlens.llm.search.blocks import search_by_blocks
from marketlens.llm.search.top_k import quantise, select_valid_vectors
from marketlens.llm.search.windows import (
    POSITIVE_SCHEMA,
    TRIPLET_SCHEMA,
    AnchorBlock,
    ScoreWindows,
    anchor_hash,
)
from marketlens.llm.sharing import broadcasting
from marketlens.llm.tables import stored_steps
from marketlens.operators.ranking import top_per_group
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import materialize


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds rows that score nearly as high as an anchor's positives but have a different label.

    The score is the inner product with the anchor. Rows are ranked by descending score, with ties
    broken by smaller id. Anchors are broadcast in blocks of about `block_components` components.
    """

    windows: ScoreWindows = ScoreWindows()
    block_components: int = 1 << 22

    def run(self, anchors: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return (anchor, positive, negative) id triplets with the negative's `rank` and both scores.

        Both inputs need a `vec_id`, a `label` and an integer `vector`; other columns are ignored.
        Rows missing any of the three, or with a null component, are dropped, and duplicate ids keep
        the row with the greatest vector. An anchor is never its own positive. Anchors without
        positives produce no rows, nor do positives with a score below zero or an empty window.
        Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. The result is
        empty if either input is empty.
        """
        spark = candidates.sparkSession
        windows = self.windows
        anchor_size = size("vector") + windows.positives * (1 + windows.negatives)
        with stored_steps(spark) as store:
            candidates = _select_labelled_vectors(candidates)
            # Scoring costs far more than reading, so repartition even small tables to use all cores.
            if candidates.rdd.getNumPartitions() < (
                num_cores := spark.sparkContext.defaultParallelism
            ):
                candidates = candidates.repartition(num_cores)
            mine_block = partial(self._mine_block, store(candidates))
            return search_by_blocks(
                _select_labelled_vectors(anchors),
                anchor_size,
                self.block_components,
                mine_block,
                TRIPLET_SCHEMA,
            )

    def _mine_block(self, candidates: DataFrame, anchors: pa.RecordBatch) -> DataFrame:
        spark = candidates.sparkSession
        order_by = [desc("score"), asc("vec_id")]
        with broadcasting(spark, AnchorBlock(anchors, self.windows)) as block_bc:
            matches = candidates.mapInArrow(
                lambda batches: block_bc.value.best_positives(batches), POSITIVE_SCHEMA
            )
            positives = top_per_group(
                matches, ["anchor_id"], order_by, self.windows.positives, "rank"
            )
            with broadcasting(spark, positives.toArrow()) as positives_bc:
                sort_keys = candidates.mapInArrow(
                    lambda batches: block_bc.value.pair_keys(
                        batches, positives_bc.value
                    ),
                    "key binary",
                )
                triplets = (
                    sort_keys.rdd.map(lambda row: (bytes(row[0]), None))
                    .repartitionAndSortWithinPartitions(
                        get_shuffle_partitions(spark), anchor_hash
                    )
                    .keys()
                    .mapPartitions(self.windows.sweep)
                )
                return materialize(spark.createDataFrame(triplets, TRIPLET_SCHEMA))


def mine_hard_negatives(
    embeddings: DataFrame, anchor_every: int = 50, scale: int = 256
) -> DataFrame:
    """Mine hard negatives from a table of `vec_id`, `label` and float `embedding`.

    Embeddings are quantised by `scale`. Rows whose id is divisible by `anchor_every` are the anchors.
    """
    vector = quantise(col("embedding"), scale).alias("vector")
    vectors = embeddings.select("vec_id", "label", vector)
    return HardNegativeMiner().run(
        vectors.filter(col("vec_id") % anchor_every == 0), vectors
    )


def _select_labelled_vectors(df: DataFrame) -> DataFrame:
    return select_valid_vectors(df.filter(filled("label")), col("label").cast("string"))
