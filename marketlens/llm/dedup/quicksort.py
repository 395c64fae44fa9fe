"""Vectorized multikey quicksort that splits all unsorted partitions at once in each iteration.

See Bentley and Sedgewick, "Fast algorithms for sorting and searching strings", 1997.
"""

import numpy as np

_LESS, _EQUAL, _GREATER = _SIDES = range(3)


def rank_strings(strings: np.ndarray) -> np.ndarray:
    """Return the zero-based lexicographic rank of each row of a byte matrix.

    Equal rows share the lowest rank. Each partition is split three ways on one eight-byte symbol
    of its pivot, and only strings that tie with the pivot advance to their next symbol.
    """
    symbols = _pack_symbols(strings)
    ranks = np.zeros(len(symbols), np.int64)
    # The pivot is the last string in its partition, so shuffling once makes every pivot random.
    rows = np.random.default_rng(0).permutation(len(symbols))
    current_symbols = symbols[rows, 0]
    partition_ids = np.zeros(len(rows), np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(rows):
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = current_symbols
        pivots = pivots[partition_ids]
        sides = (current_symbols >= pivots).view(np.int8) + (
            current_symbols > pivots
        ).view(np.int8)
        partition_ids = partition_ids * len(_SIDES) + sides

        sizes = np.bincount(partition_ids, minlength=len(starts) * len(_SIDES))
        starts = starts.repeat(len(_SIDES))
        depths = depths.repeat(len(_SIDES))
        less, equal, greater = (slice(side, None, len(_SIDES)) for side in _SIDES)
        starts[equal] += sizes[less]
        starts[greater] += sizes[less] + sizes[equal]
        depths[equal] += 1

        needs_split = (sizes > 1) & (depths < symbols.shape[1])
        is_pending = needs_split[partition_ids]
        finished = np.flatnonzero(~is_pending)
        ranks[rows[finished]] = starts[partition_ids[finished]]
        tied = np.flatnonzero(is_pending & (sides == _EQUAL))
        current_symbols[tied] = symbols[rows[tied], depths[partition_ids[tied]]]
        rows = rows[is_pending]
        current_symbols = current_symbols[is_pending]
        partition_ids = (np.cumsum(needs_split) - 1)[partition_ids[is_pending]]
        starts = starts[needs_split]
        depths = depths[needs_split]
    return ranks


def _pack_symbols(strings: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").byteswap(inplace=True).view("<u8")
