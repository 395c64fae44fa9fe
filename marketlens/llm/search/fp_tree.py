"""Depth-first branch-and-bound search over an FP-tree, for one document shard and one item block.

A document's path lists its terms in descending frequency order, so documents with the same common
terms share a prefix (Han, Pei and Yin, "Mining frequent patterns without candidate generation",
2000). Scores increase with each term's count and decrease with the document's length norm. The
maximum counts and minimum norm in a subtree therefore give an upper bound on all of its scores,
and at a leaf that bound is the exact score.
"""

import heapq
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    counts_to_run_ids,
)

# Maps term counts and a document's length norm to saturated term frequencies.
SaturationFn = Callable[[np.ndarray, int], np.ndarray]


class TermVectors(NamedTuple):
    """Concatenated sparse vectors, where vector i has `sizes[i]` of the `terms` and `values`."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class TopKRanking:
    """Tracks each item's top `k` documents among those that beat the item's threshold.

    A threshold is a (score, document id) pair. A document beats it with a higher score, or with an
    equal score and a smaller id. Once an item has `k` documents, the kth becomes its threshold.
    """

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self._k = k
        self._floor_scores = threshold_scores.copy()
        self._floor_ids = threshold_ids.copy()
        self._heaps = [[] for _ in threshold_scores]

    def admits(self, items: np.ndarray, scores: np.ndarray, doc_id: int) -> np.ndarray:
        """Return a mask of the `items` whose threshold a document with these `scores` beats."""
        return scores + (doc_id < self._floor_ids[items]) > self._floor_scores[items]

    def add(self, items: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        """Add a document to the heaps of `items`, which must already have passed `admits`."""
        for item, score in zip(items.tolist(), scores.tolist()):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._k else heapq.heapreplace)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._k:
                self._floor_scores[item], self._floor_ids[item] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, document id, score) for every entry, in no particular order."""
        for item, heap in enumerate(self._heaps):
            yield from ((item, -negated_id, score) for score, negated_id in heap)


class _Node(NamedTuple):
    terms: np.ndarray
    max_counts: np.ndarray
    min_norm: int
    min_doc_id: int
    branches: list


class _Asking(NamedTuple):
    """The `items` still active for a subtree, restricted to the terms that it may contain."""

    items: np.ndarray
    starts: np.ndarray
    vectors: TermVectors

    @classmethod
    def of(cls, items: np.ndarray, vectors: TermVectors) -> "_Asking":
        has_terms = vectors.sizes > 0
        sizes = vectors.sizes[has_terms]
        return cls(
            items[has_terms], np.cumsum(sizes) - sizes, vectors._replace(sizes=sizes)
        )

    def narrowed(self, item_mask: np.ndarray, term_mask: np.ndarray) -> "_Asking":
        sizes, terms, weights = self.vectors
        mask = np.repeat(item_mask, sizes) & term_mask
        filtered = TermVectors(
            np.add.reduceat(mask, self.starts), terms[mask], weights[mask]
        )
        return self.of(self.items, filtered)


class DocumentTree:
    """An FP-tree of documents, with term ids in `[0, num_terms)` ranked most frequent first."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        norms: np.ndarray,
        counts: TermVectors,
        num_terms: int,
    ) -> None:
        self.scored_pairs = 0
        # Dense buffer, zeroed after use. Scattering sparse vectors into it avoids searches and sorts.
        self._by_term = np.zeros(num_terms, np.int64)
        frequency_order = np.argsort(
            counts_to_run_ids(counts.sizes) << 32 | counts.terms
        )
        paths = counts.terms[frequency_order]
        values = counts.values[frequency_order]
        offsets = counts_to_offsets(counts.sizes)
        keys = pa.table(
            {"path": to_binary_array(paths.astype(">u4"), offsets), "doc_id": doc_ids}
        )
        order = pc.sort_indices(
            keys, [(key, "ascending") for key in keys.column_names]
        ).to_numpy()
        starts = offsets[:-1][order]
        stops = offsets[1:][order]
        self._shared_depths = _shared_depths(paths, starts, stops - starts)
        self._leaves = [
            _Node(paths[start:stop], values[start:stop], int(norm), int(doc_id), [])
            for start, stop, norm, doc_id in zip(
                starts, stops, norms[order], doc_ids[order]
            )
        ]
        self._root = self._subtree(0, len(order))

    def search(
        self, weights: TermVectors, saturation: SaturationFn, ranking: TopKRanking
    ) -> None:
        """Update `ranking` with the top documents for each item, given the items' term `weights`.

        All items traverse the tree together. A subtree is pruned for an item when its upper bound
        does not beat that item's current threshold.
        """
        stack = [(self._root, _Asking.of(np.arange(len(weights.sizes)), weights))]
        while stack:
            node, active = stack.pop()
            self._by_term[node.terms] = saturation(node.max_counts, node.min_norm)
            term_bounds = self._by_term[active.vectors.terms] * active.vectors.values
            self._by_term[node.terms] = 0
            bounds = np.add.reduceat(term_bounds, active.starts)
            is_candidate = ranking.admits(active.items, bounds, node.min_doc_id)
            if not node.branches:
                self.scored_pairs += len(bounds)
                ranking.add(
                    active.items[is_candidate], bounds[is_candidate], node.min_doc_id
                )
            elif is_candidate.any():
                still_active = active.narrowed(is_candidate, term_bounds > 0)
                stack += [(child, still_active) for child in reversed(node.branches)]

    def _subtree(self, start: int, stop: int) -> _Node:
        """Build the subtree for a range of documents, rooted where their paths diverge."""
        if stop - start == 1:
            return self._leaves[start]
        children = [self._subtree(*span) for span in self._branches(start, stop)]
        terms, counts, norms, doc_ids, _ = zip(*children)
        terms = np.concatenate(terms)
        np.maximum.at(self._by_term, terms, np.concatenate(counts))
        terms.sort()
        terms = terms[np.diff(terms, prepend=-1) > 0]
        max_counts, self._by_term[terms] = self._by_term[terms], 0
        return _Node(terms, max_counts, min(norms), min(doc_ids), children)

    def _branches(self, start: int, stop: int) -> list[tuple[int, int]]:
        """Split a range of documents into child ranges that share the same next term.

        A child with over half of the documents would barely tighten the bound, so it is replaced by
        its own children. This keeps the depth logarithmic regardless of shared prefix length.
        """
        spans, (low, high) = [], (start, stop)
        while 2 * (high - low) > stop - start:
            prefix_lengths = self._shared_depths[low : high - 1]
            splits = (
                low + 1 + np.flatnonzero(prefix_lengths == prefix_lengths.min())
            ).tolist()
            spans_by_size = sorted(
                pairwise([low, *splits, high]), key=lambda span: span[1] - span[0]
            )
            low, high = spans_by_size.pop()
            spans += spans_by_size
        return sorted([*spans, (low, high)])


def _shared_depths(
    paths: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix of each path and the next."""
    prefix_lengths = np.minimum(sizes[:-1], sizes[1:])
    pair_ids = counts_to_run_ids(prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    is_mismatch = (
        paths[starts[pair_ids] + positions] != paths[starts[pair_ids + 1] + positions]
    )
    np.minimum.at(prefix_lengths, pair_ids[is_mismatch], positions[is_mismatch])
    return prefix_lengths
