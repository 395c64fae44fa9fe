"""BPE symbol merging using a priority queue of adjacent pairs.

Every adjacent pair of symbols that forms a vocabulary piece is queued for its word. The pair with
the highest-scoring piece is merged first, with ties going to the leftmost, and the pairs that the
merged symbol forms with its neighbours are then enqueued (Kudo and Richardson, "SentencePiece: a
simple and language independent subword tokenizer and detokenizer for neural text processing", 2018).
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from marketlens.llm.arrays import counts_to_offsets, concat_ranges
from marketlens.llm.tokens.hash_table import MISSING, HashTable

# Placeholder for a symbol that was merged into its left neighbour.
GAP = -1

# Words shorter than one of these widths are padded into matrix rows for vectorised merging.
_ROW_WIDTHS = (8, 16, 32, 64)


class MergeScheduler:
    """Applies a vocabulary's merges, given a piece-to-id mapping and the score of each id."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]) -> None:
        self._merges = {
            pieces[piece[:split]] << 32 | pieces[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        pair_keys = np.fromiter(self._merges, np.uint64)
        merged_ids = np.array([*self._merges.values()])
        self._merge_table = HashTable(pair_keys, merged_ids)
        # Equal scores share a merge rank. The last entry is a sentinel for pairs that form no piece.
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        self._turns = np.append(ranks, MISSING).astype(np.int32)

    def merge(self, symbols: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Apply all merges to the concatenated words in `symbols`, leaving `GAP` in freed positions."""
        merged = symbols.astype(np.int64)
        starts = counts_to_offsets(word_lengths)[:-1]
        buckets = np.searchsorted(_ROW_WIDTHS, word_lengths, "right")
        for bucket, width in enumerate(_ROW_WIDTHS):
            word_indices = np.flatnonzero((buckets == bucket) & (word_lengths > 1))
            positions = concat_ranges(starts[word_indices], word_lengths[word_indices])
            padded_positions = concat_ranges(
                np.arange(len(word_indices)) * width, word_lengths[word_indices]
            )
            padded = np.full(len(word_indices) * width, GAP)
            padded[padded_positions] = merged[positions]
            merged[positions] = self._merge_rows(padded, width)[padded_positions]
        for word_index in np.flatnonzero(buckets == len(_ROW_WIDTHS)):
            positions = slice(
                starts[word_index], starts[word_index] + word_lengths[word_index]
            )
            merged[positions] = self._merge_long_word(merged[positions].tolist())
        return merged

    def _merge_rows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge the top-ranked pair of every row on each iteration. Each row must end in a `GAP`."""
        positions = np.arange(len(symbols))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        piece_ids, ranks = np.full((2, len(symbols)), MISSING, np.int32)

        def enqueue_pairs(lefts: np.ndarray) -> None:
            pair_keys = symbols[lefts] << 32 | symbols[next_pos[lefts]]
            piece_ids[lefts] = merged_ids = self._merge_table.get(
                pair_keys.view(np.uint64)
            )
            ranks[lefts] = self._turns.take(merged_ids, mode="clip")

        enqueue_pairs(np.flatnonzero(symbols != GAP))
        ranks_by_row = ranks.reshape(-1, width)
        active_rows = np.arange(len(symbols) // width)
        while len(active_rows):
            lefts = active_rows * width + ranks_by_row[active_rows].argmin(axis=1)
            can_merge = ranks[lefts] != MISSING
            active_rows, lefts = active_rows[can_merge], lefts[can_merge]
            rights = next_pos[lefts]
            symbols[lefts], symbols[rights], ranks[rights] = (
                piece_ids[lefts],
                GAP,
                MISSING,
            )
            next_pos[lefts] = next_pos[rights]
            prev_pos[next_pos[lefts]] = lefts
            enqueue_pairs(np.concatenate([prev_pos[lefts], lefts]))
        return symbols

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge a single word using a heap with lazy deletion: stale pairs are skipped when popped."""
        symbols, heap = [GAP, *symbols, GAP], []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def lookup_merge(left: int) -> int | None:
            return self._merges.get(symbols[left] << 32 | symbols[next_pos[left]])

        def enqueue_pair(left: int) -> None:
            if (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (self._turns.item(piece_id), left, piece_id))

        for left in range(1, len(symbols) - 1):
            enqueue_pair(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                symbols[left], symbols[right], next_pos[left] = (
                    piece_id,
                    GAP,
                    next_pos[right],
                )
                prev_pos[next_pos[left]] = left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)
        return symbols[1:-1]
