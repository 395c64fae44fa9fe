"""Branch and bound over a ball tree, for one shard of vectors and a block of queries.

No vector in a ball scores more with a query q than q . centre + |q| * radius (Ram and Gray,
"Maximum inner-product search using cone trees", 2012).
"""

import heapq
from typing import NamedTuple

import numpy as np

from marketlens.llm.search.products import NO_SCORE, best_of, inner_products

# Widens every bound by more than floating-point arithmetic can be off.
_SLACK = 1e-9


class _Ball(NamedTuple):
    rows: slice
    centre: np.ndarray
    radius: float
    halves: tuple[int, ...]


class BallTree:
    """Integer `vectors` with their `ids`, nested in balls down to `leaf_rows` each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> None:
        self.scored_pairs = 0
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._leaf_rows = leaf_rows
        self._balls = []
        self._root = self._enclose(0, len(ids))

    def search(
        self,
        queries: np.ndarray,
        own_ids: np.ndarray | None,
        floors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each query's `k` best scores of at least its floor, and their ids, ties to the smaller.

        Balls are opened in the order of their upper bounds, and only for the queries whose current
        kth score does not exceed their bound. A query never finds its entry in `own_ids`.
        """
        dimensions = self._vectors.shape[1]
        queries = np.pad(queries, [(0, 0), (0, dimensions)])[:, :dimensions]
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        kth_scores = floors.copy()
        points = queries.astype(np.float64)
        lengths = np.linalg.norm(points, axis=1)
        waiting = [
            (0.0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while waiting:
            _, number, asking, bounds = heapq.heappop(waiting)
            ball = self._balls[number]
            asking = asking[bounds >= kth_scores[asking]]
            if not len(asking):
                continue
            for half in ball.halves:
                _, centre, radius, _ = self._balls[half]
                bounds = points[asking] @ centre + lengths[asking] * radius
                heapq.heappush(waiting, (-bounds.max(), half, asking, bounds))
            if ball.halves:
                continue

            found = inner_products(queries[asking], self._vectors[ball.rows])
            self.scored_pairs += found.size
            found[found < kth_scores[asking, None]] = NO_SCORE
            if own_ids is not None:
                found[own_ids[asking, None] == self._ids[ball.rows]] = NO_SCORE
            gains = (found > NO_SCORE).any(axis=1)
            asking, found = asking[gains], found[gains]
            scores[asking], ids[asking] = best_of(
                np.hstack([scores[asking], found]),
                np.hstack(
                    [ids[asking], np.broadcast_to(self._ids[ball.rows], found.shape)]
                ),
                k,
            )
            kth_scores[asking] = np.maximum(kth_scores[asking], scores[asking, -1])
        return scores, ids

    def _enclose(self, start: int, stop: int) -> int:
        """Build the ball around some rows. Halving at the median copes with any number of ties."""
        rows, halves = slice(start, stop), ()
        points = self._vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        if stop - start > self._leaf_rows:
            pole = points[distances.argmax()]
            opposite = points[np.linalg.norm(points - pole, axis=1).argmax()]
            order = start + np.argsort(points @ (opposite - pole))
            self._ids[rows], self._vectors[rows] = (
                self._ids[order],
                self._vectors[order],
            )
            middle = (start + stop) // 2
            halves = (self._enclose(start, middle), self._enclose(middle, stop))
        radius = distances.max() + _SLACK * (distances.max() + np.linalg.norm(centre))
        self._balls.append(_Ball(rows, centre, radius, halves))
        return len(self._balls) - 1
