"""Executor-side lexical search: tokenization, term counts and fixed-point BM25 scoring.

See Robertson and Zaragoza, "The probabilistic relevance framework: BM25 and beyond", 2009.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    Batches,
    to_binary_array,
    get_string_buffers,
    to_list_array,
    rebatch_by_list_size,
    split_text_batches,
)
from marketlens.llm.search.fp_tree import DocumentTree, TopKRanking, TermVectors
from marketlens.llm.words import Words

VECTOR_SCHEMA = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
MATCH_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Lower-cases ASCII letters, maps non-alphanumeric ASCII to a space and keeps all other bytes.
_TERM_BYTE_TABLE = np.uint8(
    [
        byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, with k1 in tenths and b in percent. All results are rounded down."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weights(self, doc_frequencies: np.ndarray, documents: int) -> np.ndarray:
        """Return IDF weights in thousandths, where `documents` is the corpus document count."""
        ratios = (
            (2 * documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(
        self, lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return length normalisation factors in percent, given document `lengths` in terms."""
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // total_length
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def saturation(self, counts: np.ndarray, norm: int) -> np.ndarray:
        """Return the term frequency saturation of `counts`, in millionths of the term weight."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norm)


@dataclass(frozen=True)
class ItemBlock:
    """A block of query items stored as term `counts`, with term ids indexing into `vocabulary`."""

    item_ids: np.ndarray
    vocabulary: pa.Array
    counts: TermVectors

    @classmethod
    def of(cls, items: pa.RecordBatch) -> "ItemBlock":
        """Build a block by tokenizing the `text` of each `item_id`."""
        terms = _tokenize(items["text"])
        counts = _build_term_vectors(terms.text_no, terms.codes, len(items))
        return cls(items["item_id"].to_numpy(), terms.vocabulary, counts)

    def restricted_vectors(self, documents: Batches) -> Batches:
        """Yield each document's `length` and the `counts` of its `terms` that occur in any item."""
        for batch in split_text_batches(documents):
            terms = _tokenize(batch["text"])
            term_ids = pc.index_in(terms.vocabulary, self.vocabulary).fill_null(-1)
            term_ids = term_ids.to_numpy()[terms.codes]
            in_vocab = term_ids >= 0
            sizes, *arrays = _build_term_vectors(
                terms.text_no[in_vocab], term_ids[in_vocab], len(batch)
            )
            arrays = (
                to_list_array(sizes, values.astype(np.int32)) for values in arrays
            )
            columns = [batch["doc_id"], terms.per_text, *arrays]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])


class Bm25Matcher:
    """Finds the top-scoring documents for a block of items, using corpus-wide statistics."""

    def __init__(
        self,
        block: ItemBlock,
        formula: Bm25Params,
        doc_frequencies: np.ndarray,
        documents: int,
        total_length: int,
    ) -> None:
        self._item_ids = block.item_ids
        self._formula = formula
        self._corpus_size = documents, total_length
        self._places = np.argsort(np.argsort(-doc_frequencies, kind="stable"))
        sizes, terms, term_counts = block.counts
        weights = formula.weights(doc_frequencies, documents)[terms] * term_counts
        self._weights = TermVectors(sizes, self._places[terms], weights)

    def best_matches(
        self, vectors: Batches, ranking: TopKRanking, terms_per_shard: int
    ) -> Batches:
        """Search one FP-tree per shard of `vectors`, then yield the entries of `ranking`."""
        for shard in rebatch_by_list_size(vectors, "terms", terms_per_shard):
            counts = TermVectors(
                shard["terms"].value_lengths().to_numpy(),
                self._places[shard["terms"].flatten().to_numpy()],
                shard["counts"].flatten().to_numpy().astype(np.int64),
            )
            norms = self._formula.norms(shard["length"].to_numpy(), *self._corpus_size)
            tree = DocumentTree(
                shard["doc_id"].to_numpy(), norms, counts, len(self._places)
            )
            tree.search(self._weights, self._formula.saturation, ranking)
        item_indices, doc_ids, scores = (
            np.array([*ranking.entries()], np.int64).reshape(-1, 3).T
        )
        matches = {
            "item_id": self._item_ids[item_indices],
            "doc_id": doc_ids,
            "score": scores,
        }
        yield pa.record_batch(matches)


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = get_string_buffers(texts)
    return Words.of(
        to_binary_array(_TERM_BYTE_TABLE[data], offsets).view(pa.large_string())
    )


def _build_term_vectors(
    text_no: np.ndarray, terms: np.ndarray, num_texts: int
) -> TermVectors:
    pairs, counts = np.unique(text_no << 32 | terms, return_counts=True)
    return TermVectors(
        np.bincount(pairs >> 32, minlength=num_texts), pairs & 0xFFFFFFFF, counts
    )
