"""What tasks compute for hard-negative mining: pair scores, their sort keys, and the sweep.

A key is the anchor, the score inverted, the row's role and its id, each in bytes that sort like
the numbers. At equal scores positives come first, since a window may include its own positive's
score.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketlens.llm.arrays import Batches, bounded_slices, byte_strings
from marketlens.llm.search.products import NO_SCORE, as_matrix, best_of, inner_products

POSITIVE_SCHEMA = "anchor_id bigint, vec_id bigint, score bigint"
TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

_POSITIVE, _NEGATIVE = 0, 1
_KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("role", "u1"), ("id", ">u8")])
_KEY_FORMAT = ">QQBQ"
_SIGN = 1 << 63
_TILE_ANCHORS = 128
_TILE_ROWS = 2048


@dataclass(frozen=True)
class Windows:
    """Which negatives are hard.

    Each of an anchor's best `positives` opens a window from `low_percent` to `high_percent` of its
    score, both included, and takes the best `negatives` in it.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("There must be at least one positive and one negative")
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError(
                "A window must rise, and lie within 0 to 100 percent of its positive"
            )

    def ends(self, score: int | np.ndarray) -> tuple:
        """The lowest and highest whole score in a window. Below 0 they cross, leaving it empty."""
        return -(-self.low_percent * score // 100), self.high_percent * score // 100

    def sweep(self, keys: Iterable[bytes]) -> Iterator[tuple]:
        """Task: the triplets of sorted keys. Only one anchor's open windows are held at a time."""
        current, windows = None, []
        for key in keys:
            anchor, inverted, role, row = struct.unpack(_KEY_FORMAT, key)
            anchor, score, row = anchor - _SIGN, _SIGN - 1 - inverted, row - _SIGN
            if anchor != current:
                current, windows = anchor, []
            if role == _POSITIVE:
                windows.append(_OpenWindow(row, score, *self.ends(score)))
                continue
            windows = [
                w for w in windows if score >= w.lowest and w.taken < self.negatives
            ]
            for window in windows:
                if score <= window.highest:
                    window.taken += 1
                    yield anchor, window.positive_id, window.taken, row, window.score, score


@dataclass
class _OpenWindow:
    positive_id: int
    score: int
    lowest: int
    highest: int
    taken: int = 0


class AnchorBlock:
    """Some anchors by ascending `vec_id`, to be scored against the rows of a task."""

    def __init__(self, anchors: pa.RecordBatch, windows: Windows) -> None:
        self._ids = anchors["vec_id"].to_numpy()
        self._vectors = anchors["vector"]
        self._labels = anchors["label"].dictionary_encode()
        self._windows = windows

    def best_positives(self, rows: Batches) -> Batches:
        """Task: for each anchor, the best of the other rows that have its label."""
        leaders = _Leaders(len(self._ids), self._windows.positives)
        for anchors, ids, scores, same_label in self._tiles(rows):
            leaders.offer(
                anchors, ids, scores, same_label & (self._ids[anchors, None] != ids)
            )
        anchors, ids, scores = leaders.entries()
        yield pa.record_batch(
            {"anchor_id": self._ids[anchors], "vec_id": ids, "score": scores}
        )

    def pair_keys(self, rows: Batches, positives: pa.Table) -> Batches:
        """Task: the `key` of each row that is among the `positives`, or the best here in a window.

        No other pair can be part of a triplet, as this task alone has enough better ones.
        """
        shape = self._windows.positives, len(self._ids)
        anchor_ids, positive_ids, positive_scores, ranks = (
            positives[name].to_numpy()
            for name in ("anchor_id", "vec_id", "score", "rank")
        )
        places = ranks - 1, np.searchsorted(self._ids, anchor_ids)
        lowest = np.zeros(shape, np.int64)
        highest = np.full(shape, NO_SCORE)
        lowest[places], highest[places] = self._windows.ends(
            positive_scores.astype(object)
        )

        by_window = [_Leaders(len(self._ids), self._windows.negatives) for _ in lowest]
        wanted_ids = np.unique(positive_ids)
        seen_ids = [np.zeros(0, np.int64)]
        for anchors, ids, scores, same_label in self._tiles(rows):
            if anchors.start == 0:
                seen_ids.append(ids[np.isin(ids, wanted_ids)])
            for leaders, low, high in zip(
                by_window, lowest[:, anchors], highest[:, anchors]
            ):
                inside = (low[:, None] <= scores) & (scores <= high[:, None])
                leaders.offer(anchors, ids, scores, inside & ~same_label)

        here = np.isin(positive_ids, np.concatenate(seen_ids))
        keys = [
            _keys(
                anchor_ids[here], positive_scores[here], _POSITIVE, positive_ids[here]
            )
        ]
        for leaders in by_window:
            anchors, ids, scores = leaders.entries()
            keys.append(_keys(self._ids[anchors], scores, _NEGATIVE, ids))
        # A row that lies in several windows of an anchor is sent once.
        yield pa.record_batch({"key": pa.concat_arrays(keys).unique()})

    def _tiles(
        self, rows: Batches
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Some anchors, the ascending ids of some rows, their scores and whether labels agree."""
        anchor_labels = self._labels.indices.to_numpy()
        for batch in rows:
            for start in range(0, len(batch), _TILE_ROWS):
                tile = batch.slice(start, _TILE_ROWS).sort_by("vec_id")
                ids = tile["vec_id"].to_numpy()
                vectors = as_matrix(tile["vector"])
                labels = pc.index_in(tile["label"], self._labels.dictionary).fill_null(
                    -1
                )
                for anchors in bounded_slices(np.ones_like(self._ids), _TILE_ANCHORS):
                    scores = inner_products(as_matrix(self._vectors[anchors]), vectors)
                    yield anchors, ids, scores, anchor_labels[
                        anchors, None
                    ] == labels.to_numpy()


class _Leaders:
    """The `k` best rows offered to each anchor so far."""

    def __init__(self, anchors: int, k: int) -> None:
        self._scores = np.full((anchors, k), NO_SCORE)
        self._ids = np.zeros((anchors, k), np.int64)

    def offer(
        self, anchors: slice, ids: np.ndarray, scores: np.ndarray, fit: np.ndarray
    ) -> None:
        """Consider the rows that `fit`. As `ids` ascend, the first of equal scores is the best."""
        fit = fit & (scores >= self._scores[anchors, -1:])
        gaining = np.flatnonzero(fit.any(axis=1))
        offered = np.where(fit[gaining], scores[gaining], NO_SCORE)
        each = np.arange(len(gaining))
        gaining = anchors.start + gaining
        k = self._scores.shape[1]
        best_scores = [self._scores[gaining]]
        best_ids = [self._ids[gaining]]
        for _ in range(k):
            columns = offered.argmax(axis=1)
            best_scores.append(offered[each, columns, None])
            best_ids.append(ids[columns, None])
            offered[each, columns] = NO_SCORE
        merged = best_of(np.hstack(best_scores), np.hstack(best_ids), k)
        self._scores[gaining], self._ids[gaining] = merged

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchor's number, the row's id and the score of all entries."""
        taken = self._scores > NO_SCORE
        return taken.nonzero()[0], self._ids[taken], self._scores[taken]


def anchor_hash(key: bytes) -> int:
    """A hash of the anchor in a key, by which its pairs come together."""
    return xxh3_64_intdigest(key[:8])


def _keys(
    anchor_ids: np.ndarray, scores: np.ndarray, role: int, ids: np.ndarray
) -> pa.Array:
    keys = np.empty(len(ids), _KEY)
    for field, numbers in {"anchor": anchor_ids, "score": ~scores, "id": ids}.items():
        keys[field] = numbers.view(np.uint64) ^ np.uint64(_SIGN)
    keys["role"] = role
    packed = byte_strings(keys.view(np.uint8), np.arange(len(keys) + 1) * _KEY.itemsize)
    return packed.cast(pa.binary())
