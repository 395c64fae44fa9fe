"""Ranked lexical search: the top-k documents for each item by exact BM25 score.

Document text is never shuffled. For each block of items, one pass filters every document down to
the terms used by those items, which also yields the corpus statistics. Each task then builds
FP-trees over its local documents and searches them. A sample of the documents is searched first,
and each item's kth score in that sample is the initial pruning threshold for the rest.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    octet_length,
    size,
    xxhash64,
    zeroifnull,
)

from marketlens.llm.arrays import Batches
from marketlens.llm.search.blocks import search_by_blocks
from marketlens.llm.search.bm25 import (
    MATCH_SCHEMA,
    VECTOR_SCHEMA,
    Bm25Params,
    ItemBlock,
    Bm25Matcher,
)
from marketlens.llm.search.fp_tree import TopKRanking
from marketlens.llm.sharing import broadcasting
from marketlens.llm.tables import deduplicate_by_id, stored_steps, text_or_empty
from marketlens.operators.ranking import top_per_group
from marketlens.sources.scratch import Store, materialize

_RANKED_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
# One in N documents is sampled and searched first to seed the pruning thresholds.
_SAMPLE_ONE_IN = 16


@dataclass(frozen=True)
class LexicalSearch:
    """Finds the `k` highest-scoring documents for each item, breaking ties by smaller id.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Repeated
    terms in an item count once per occurrence. Items are broadcast in blocks of about `block_bytes`,
    and each tree holds about `shard_terms` document terms, which bounds task memory.
    """

    k: int = 20
    formula: Bm25Params = Bm25Params()
    block_bytes: int = 1 << 21
    shard_terms: int = 1 << 19

    def run(self, items: DataFrame, documents: DataFrame) -> DataFrame:
        """Return `item_id`, 1-based `rank`, `doc_id` and `score` for matches with a positive score.

        Each input needs its id column and a `text` of any length; other columns are ignored. Null
        or empty text has no terms: such items match nothing, and such documents are excluded from
        both the results and the corpus statistics. Rows without an id are dropped, and duplicate
        ids keep the row with the greatest text. The result is empty if either input is empty.
        """
        search = partial(self._search_block, _texts(documents, "doc_id"))
        # Add k because even a very short item needs memory for its matches.
        item_size = octet_length("text") + self.k
        return search_by_blocks(
            _texts(items, "item_id"),
            item_size,
            self.block_bytes,
            search,
            _RANKED_SCHEMA,
        )

    def _search_block(self, documents: DataFrame, items: pa.RecordBatch) -> DataFrame:
        spark = documents.sparkSession
        block = ItemBlock.of(items)
        with stored_steps(spark) as store:
            with broadcasting(spark, block) as block_bc:
                term_vectors = documents.mapInArrow(
                    lambda batches: block_bc.value.restricted_vectors(batches),
                    VECTOR_SCHEMA,
                )
                wave = (xxhash64("doc_id") % _SAMPLE_ONE_IN != 0).cast("int")
                vectors = store(term_vectors.withColumn("wave", wave), "wave")
            matcher = self._matcher(block, vectors)
            top_k = self._ranked(spark.createDataFrame([], MATCH_SCHEMA).limit(0))
            for wave_id in (0, 1):
                wave_vectors = vectors.filter(
                    (col("wave") == wave_id) & (size("terms") > 0)
                )
                top_k = self._improved(
                    top_k, wave_vectors, matcher, self._floors(block, top_k), store
                )
            return materialize(top_k.select("item_id", "rank", "doc_id", "score"))

    def _matcher(self, block: ItemBlock, vectors: DataFrame) -> Bm25Matcher:
        doc_length = col("length")
        corpus_stats = vectors.agg(
            count_if(doc_length > 0), zeroifnull(F.sum(doc_length))
        ).first()
        term_counts = (
            vectors.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_frequencies = np.zeros(len(block.vocabulary), np.int64)
        doc_frequencies[term_counts["term"].to_numpy()] = term_counts["count"]
        return Bm25Matcher(block, self.formula, doc_frequencies, *corpus_stats)

    def _floors(
        self, block: ItemBlock, top_k: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's current kth score and doc id as its pruning threshold.

        Items with fewer than k matches accept any positive score.
        """
        kth_matches = top_k.filter(col("rank") == self.k).toArrow()
        indices = np.searchsorted(block.item_ids, kth_matches["item_id"].to_numpy())
        scores = np.zeros(len(block.item_ids), np.int64)
        doc_ids = np.full(len(block.item_ids), np.iinfo(np.int64).min)
        scores[indices], doc_ids[indices] = kth_matches["score"], kth_matches["doc_id"]
        return scores, doc_ids

    def _improved(
        self,
        top_k: DataFrame,
        vectors: DataFrame,
        matcher: Bm25Matcher,
        thresholds: tuple[np.ndarray, np.ndarray],
        store: Store,
    ) -> DataFrame:
        k, shard_terms = self.k, self.shard_terms
        with broadcasting(vectors.sparkSession, matcher) as matcher_bc:

            def search_partition(batches: Batches) -> Batches:
                return matcher_bc.value.best_matches(
                    batches, TopKRanking(k, *thresholds), shard_terms
                )

            matches = vectors.mapInArrow(search_partition, MATCH_SCHEMA)
            return store(self._ranked(matches.union(top_k.drop("rank"))))

    def _ranked(self, matches: DataFrame) -> DataFrame:
        order_by = [desc("score"), asc("doc_id")]
        return top_per_group(matches, ["item_id"], order_by, self.k, "rank")


def _texts(df: DataFrame, id_column: str) -> DataFrame:
    texts = df.select(col(id_column).cast("bigint"), text_or_empty())
    return deduplicate_by_id(texts, id_column, "text")
