"""Executor-side logic for near-duplicate detection: shingle sets, MinHash bands and odd sketches.

An odd sketch flips one bit of a bitmap for each MinHash sample. Samples shared by two documents
cancel out in the XOR of their sketches, so its popcount estimates their symmetric difference, and
is most accurate for highly similar documents (Mitzenmacher, Pagh and Pham, "Efficient estimation
for high similarities using odd sketches", 2014).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from marketlens.llm.arrays import (
    MAX_BATCH_BYTES,
    Batches,
    bounded_slices,
    to_list_array,
    counts_to_offsets,
    counts_to_run_ids,
    mix64,
    split_text_batches,
    slice_texts_by_bytes,
)
from marketlens.llm.dedup.components import find_local_roots
from marketlens.llm.words import Words

SKETCH_WORDS = 16
SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
CANDIDATE_SCHEMA = "doc_ids array<bigint>, n_shingles bigint"
SHINGLE_OWNER_SCHEMA = "shingle bigint, doc_id bigint, label bigint"

_SKETCH_BITS = 64 * SKETCH_WORDS
# A pair is pruned if its sketch estimate is this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 6
_SHINGLES_PER_BATCH = 512
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of shingles (`shingle_words` consecutive words,
    ASCII-lowercased) have a Jaccard similarity of at least `percent` percent. Each band has
    `band_samples` MinHash samples, and the number of bands is chosen so that a pair exactly at the
    threshold has a false negative probability of at most `miss_chance`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_samples: int = 5
    miss_chance: float = 1e-7
    seed: int = 42

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = max(
            1 - (self.percent / 100) ** self.band_samples, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance, band_miss_prob))

    @property
    def samples(self) -> int:
        """The number of MinHash samples."""
        return self.bands * self.band_samples

    @property
    def max_odd_bits(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        With n bits, k samples and z differing bits, the estimate is 1 + n / 4k * ln(1 - 2z / n).
        """
        threshold = self.percent / 100
        lower_bound = threshold - _PREFILTER_STD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )
        bit_flips = 2 * self.samples * (1 - lower_bound)
        return math.ceil(-_SKETCH_BITS / 2 * math.expm1(-2 * bit_flips / _SKETCH_BITS))

    def signatures(self, documents: Batches) -> Batches:
        """Yield the shingle count, set digest, band hashes and odd sketch of each `text`."""
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, self.samples, np.uint32
        )
        for batch in split_text_batches(documents):
            shingle_sets = self._shingle_sets(batch["text"])
            minhashes = np.stack(
                [
                    _compute_minhashes(shingles, multipliers | 1)
                    for shingles in shingle_sets
                ]
            )
            samples = mix64(np.arange(self.samples) << 32 | minhashes)
            bands = samples.reshape(len(shingle_sets), self.bands, -1).sum(axis=2)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "bands": _matrix_to_lists(bands),
                    "sketch": _matrix_to_lists(_build_odd_sketches(samples)),
                }
            )

    def holders(self, documents: Batches) -> Batches:
        """Yield each `shingle` of each `text`, with the `doc_id` and `label` of its document.

        A shingle that occurs under several labels in a batch is emitted once, with null for both.
        """
        for batch in split_text_batches(documents):
            shingle_sets = self._shingle_sets(batch["text"])
            doc_indices = counts_to_run_ids(
                np.array([len(shingles) for shingles in shingle_sets])
            )
            shingles = np.concatenate(shingle_sets).view(np.int64)
            labels = batch["label"].to_numpy()[doc_indices]
            _, first_indices, codes = np.unique(
                shingles, return_index=True, return_inverse=True
            )
            is_shared = np.bincount(codes, labels != labels[first_indices][codes]) > 0
            rows = np.concatenate(
                [np.flatnonzero(~is_shared[codes]), first_indices[is_shared]]
            )
            owner_indices = pa.array(doc_indices[rows], mask=is_shared[codes[rows]])
            owners = batch.select(["doc_id", "label"]).take(owner_indices)
            yield owners.add_column(0, "shingle", pa.array(shingles[rows]))

    def screen(self, tiles: Batches) -> Batches:
        """Yield the `doc_ids` and `n_shingles` of each group that passes the sketch prefilter.

        A tile compares the `members` of two blocks of an LSH bucket. It skips pairs that already
        share a `label`, and pairs that collide in an earlier band, since those are handled there.
        """
        for batch in tiles:
            members = batch["members"].flatten()
            scalar_fields = ("doc_id", "label", "block", "n_shingles")
            doc_ids, labels, blocks, sizes = (
                members.field(name).to_numpy() for name in scalar_fields
            )
            sketches, bands = (
                _lists_to_matrix(members.field(name)) for name in ("sketch", "bands")
            )
            offsets = counts_to_offsets(batch["members"].value_lengths().to_numpy())
            groups = []
            for band, start, stop in zip(
                batch["band"].to_pylist(), offsets, offsets[1:]
            ):
                tile = slice(start, stop)
                left, right = self._close_pairs(
                    sketches[tile], labels[tile], blocks[tile]
                )
                earlier_bands = bands[tile, :band]
                is_new = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
                roots = find_local_roots(stop - start, left[is_new], right[is_new])
                groups += [
                    start + np.flatnonzero(roots == root)
                    for root in set(roots[left[is_new]])
                ]
            id_lists = pa.array(
                [np.sort(doc_ids[group]) for group in groups], pa.list_(pa.int64())
            )
            shingle_counts = pa.array(
                [sizes[group].sum() for group in groups], pa.int64()
            )
            yield pa.record_batch({"doc_ids": id_lists, "n_shingles": shingle_counts})

    def confirm(self, groups: Batches) -> Batches:
        """Verify each group's `members` by exact Jaccard similarity and yield a spanning forest."""
        for batch in groups:
            for rows in bounded_slices(batch["n_bytes"].to_numpy(), MAX_BATCH_BYTES):
                member_lists = batch["members"][rows]
                doc_ids, texts = member_lists.flatten().flatten()
                shingle_sets = self._shingle_sets(texts)
                offsets = counts_to_offsets(member_lists.value_lengths().to_numpy())
                roots = np.concatenate(
                    [
                        start
                        + find_local_roots(
                            stop - start, *self._linked_pairs(shingle_sets[start:stop])
                        )
                        for start, stop in zip(offsets, offsets[1:])
                    ]
                )
                edges = pa.record_batch(
                    {"node": doc_ids, "parent": doc_ids.take(roots)}
                )
                yield edges.filter(roots != np.arange(len(roots)))

    def confirm_with_pivots(self, documents: Batches) -> Batches:
        """Yield an edge from each `doc_id` to its `pivot` if they meet the exact Jaccard threshold.

        A pivot's row must directly precede the rows that reference it, because only the current
        pivot's shingle set is retained.
        """
        for batch in split_text_batches(documents):
            is_pivot = pc.equal(batch["doc_id"], batch["pivot"]).to_pylist()
            is_match = np.zeros(len(batch), bool)
            for row, shingles in enumerate(self._shingle_sets(batch["text"])):
                if is_pivot[row]:
                    pivot_shingles = shingles
                else:
                    n_shared = _intersection_size(shingles, pivot_shingles)
                    is_match[row] = self._is_link(
                        n_shared, len(shingles) + len(pivot_shingles)
                    )
            edges = pa.record_batch({"node": batch["doc_id"], "parent": batch["pivot"]})
            yield edges.filter(is_match)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        shingle_sets = []
        for rows in slice_texts_by_bytes(texts):
            words = Words.of(pc.ascii_lower(texts[rows]))
            window_counts = np.maximum(
                words.per_text - self.shingle_words + 1, words.per_text > 0
            )
            hashes = words.window_hashes(self.shingle_words, window_counts)
            shingle_sets += map(
                _unique_sorted_hashes, np.split(hashes, np.cumsum(window_counts)[:-1])
            )
        return shingle_sets

    def _close_pairs(
        self, sketches: np.ndarray, labels: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = (
            np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())
        )
        hamming_distances = np.bitwise_count(
            sketches[left, None] ^ sketches[right]
        ).sum(axis=2)
        is_candidate = (hamming_distances <= self.max_odd_bits) & (
            labels[left, None] != labels[right]
        )
        rows, columns = is_candidate.nonzero()
        return left[rows], right[columns]

    def _linked_pairs(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return self._is_link(
            _pairwise_intersection_sizes(shingle_sets, sizes), sizes[:, None] + sizes
        ).nonzero()

    def _is_link(
        self, n_shared: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * n_shared >= self.percent * (size_sum - n_shared)


def _unique_sorted_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation (multiplication by an odd number mod 2^32)."""
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        chunk = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        np.minimum(minhashes, (chunk[:, None] * multipliers).min(axis=0), out=minhashes)
    return minhashes


def _build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    parities = np.zeros((len(samples), _SKETCH_BITS), np.uint8)
    bit_indices = (samples % _SKETCH_BITS).astype(np.int64)
    np.bitwise_xor.at(parities, (np.arange(len(samples))[:, None], bit_indices), 1)
    return np.packbits(parities, axis=1).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles shared by two sorted, non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _pairwise_intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, via a membership matrix product."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_repeat = np.concatenate(
        [[False], shingles[order[1:]] == shingles[order[:-1]], [False]]
    )
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = counts_to_run_ids(sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared])
    column_counts = np.bincount(columns)
    offsets = counts_to_offsets(column_counts)
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk in bounded_slices(
        np.full(len(column_counts), len(shingle_sets)), _MAX_MATRIX_CELLS
    ):
        entries = slice(offsets[chunk.start], offsets[chunk.stop])
        membership = np.zeros((len(shingle_sets), chunk.stop - chunk.start), np.float32)
        membership[set_indices[entries], columns[entries] - chunk.start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.full(*matrix.shape), matrix.view(np.int64).ravel())


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().view(np.uint64).reshape(len(lists), -1)
