"""Shuffle-free token counting with a two-tier lookup of pre-token lengths.

The first tier is a broadcast hash table of the most frequent pre-tokens. Misses are encoded by the
tokenizer and stored in the second tier, a per-worker cache. Pre-tokens are never shuffled.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from marketlens.llm.arrays import Batches, split_text_batches, slice_texts_by_bytes
from marketlens.llm.sharing import broadcast
from marketlens.llm.tables import text_or_empty
from marketlens.llm.tokens.hash_table import MISSING, HashTable
from marketlens.llm.tokens.libraries import (
    JsonTokenizer,
    SentencePieceTokenizer,
    load_tokenizer,
)
from marketlens.llm.tokens.pretokens import iter_pretoken_batches
from marketlens.llm.words import hash_strings

_NUM_COUNT_TASKS = 4


class TokenCounter:
    """Counts tokens using `frequent_lengths`, falling back to a cache and then to the tokenizer.

    A worker deserializes a broadcast once and reuses it, so the cache persists across its tasks.
    """

    def __init__(
        self,
        tokenizer: JsonTokenizer | SentencePieceTokenizer,
        frequent_lengths: HashTable,
        cache_chars: int,
    ) -> None:
        self._tokenizer = tokenizer
        self._frequent = frequent_lengths
        self._cache_chars = cache_chars
        self._cache, self._cached_chars = {}, 0

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        totals = np.zeros(len(texts))
        for text_indices, pretokens in iter_pretoken_batches(
            map(self._tokenizer.split, texts)
        ):
            lengths = self._frequent.get(hash_strings(pretokens.dictionary))
            misses = np.flatnonzero(lengths == MISSING)
            rare_pretokens = pretokens.dictionary.take(misses).to_numpy(
                zero_copy_only=False
            )
            lengths[misses] = self._through_cache(rare_pretokens)
            totals += np.bincount(
                text_indices, lengths[pretokens.indices.to_numpy()], len(texts)
            )
        return totals.astype(np.int64)

    def _through_cache(self, pretokens: np.ndarray) -> list[int]:
        uncached = [pretoken for pretoken in pretokens if pretoken not in self._cache]
        self._cache.update(zip(uncached, self._tokenizer.lengths(uncached)))
        self._cached_chars += sum(map(len, uncached))
        lengths = [self._cache[pretoken] for pretoken in pretokens]
        if self._cached_chars > self._cache_chars:
            self._cache, self._cached_chars = {}, 0
        return lengths


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 250_000,
    sample_size: int = 4000,
    cache_chars: int = 6_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row, matching the tokenizer library.

    The lookup table holds up to `table_size` frequent pre-tokens, keyed by 64-bit hash, from a
    sample of about `sample_size` documents. A worker's cache is cleared once it exceeds
    `cache_chars` characters. These three settings affect performance only, never the counts. Null
    text is treated as empty, and every row is counted, even if its id is null or duplicated.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    texts_df = documents.select("doc_id", text_or_empty())
    sample_df = texts_df.sample(
        min(1.0, sample_size / max(texts_df.count(), 1)), seed=0
    )
    length_table = _build_frequent_length_table(sample_df, tokenizer, table_size)
    counter_bc = broadcast(
        documents.sparkSession, TokenCounter(tokenizer, length_table, cache_chars)
    )

    @arrow_udf("bigint")
    def count_tokens_udf(batch: pa.Array) -> pa.Array:
        counts = [
            counter_bc.value.count(batch[rows].to_pylist())
            for rows in slice_texts_by_bytes(batch)
        ]
        return pa.array(np.concatenate(counts))

    n_bytes = octet_length("text").cast("bigint")
    return texts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )


def _build_frequent_length_table(
    sample_df: DataFrame, tokenizer: JsonTokenizer | SentencePieceTokenizer, top_k: int
) -> HashTable:
    """Compute token counts for each partition's `top_k` pre-tokens and keep the overall `top_k`."""
    tokenizer_bc = broadcast(sample_df.sparkSession, tokenizer)

    def find_top_pretokens(batches: Batches) -> Batches:
        frequencies = Counter()
        for batch in split_text_batches(batches):
            for _, pretokens in iter_pretoken_batches(
                map(tokenizer_bc.value.split, batch["text"].to_pylist())
            ):
                counts = np.bincount(pretokens.indices.to_numpy()).tolist()
                frequencies.update(dict(zip(pretokens.dictionary.to_pylist(), counts)))
                if len(frequencies) > 2 * top_k:
                    frequencies = Counter(dict(frequencies.most_common(top_k)))
        top_pretokens = dict(frequencies.most_common(top_k))
        yield pa.record_batch(
            {
                "key": hash_strings(pa.array(top_pretokens.keys(), pa.string())).view(
                    np.int64
                ),
                "length": pa.array(
                    tokenizer_bc.value.lengths(top_pretokens), pa.int32()
                ),
                "seen": pa.array(top_pretokens.values(), pa.int64()),
            }
        )

    partition_counts = (
        sample_df.select("text")
        .repartition(_NUM_COUNT_TASKS)
        .mapInArrow(find_top_pretokens, "key bigint, length int, seen bigint")
        .toArrow()
    )
    total_counts = partition_counts.group_by(["key", "length"]).aggregate(
        [("seen", "sum")]
    )
    top_entries = total_counts.sort_by([("seen_sum", "descending")]).slice(0, top_k)
    return HashTable(
        top_entries["key"].to_numpy().view(np.uint64), top_entries["length"].to_numpy()
    )
