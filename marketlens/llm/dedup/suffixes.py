"""Executor-side logic for the suffix array: building entries and finding repeats within a bucket.

The array is sparse. Each byte window has an anchor (minimizer), the position in it whose following
bytes have the lowest hash, and only suffixes that start at an anchor are indexed. Equal windows
have their anchors at the same offset, so their suffixes share a prefix and no repeat is missed.
Adjacent windows usually share an anchor, so a single entry with its surrounding bytes represents
all of them (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting", 2003).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from marketlens.llm.arrays import (
    MAX_BATCH_BYTES,
    Batches,
    bounded_slices,
    to_binary_array,
    get_string_buffers,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    counts_to_run_ids,
    mix64,
)
from marketlens.llm.dedup.quicksort import rank_strings

# At least this many bytes of a window lie at or after its anchor. They form the suffix's prefix.
PREFIX_BYTES = 16
# The range partition key is the prefix plus a salt, so a hot prefix can span several buckets.
RANGE_KEY_DTYPE = np.dtype(f"S{PREFIX_BYTES + 8}")
SHUFFLE_BLOCK_SCHEMA = "bucket int, texts binary, numbers binary"
# A span is packed as `start << 32 | stop`. Rows with a `window` still need a cross-bucket check.
MATCH_SCHEMA = "doc_id bigint, spans array<bigint>, window binary"

_ANCHOR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_ANCHORS_PER_BATCH = 1 << 15
_WINDOWS_PER_SORT = 1 << 18


@dataclass(frozen=True)
class SuffixIndex:
    """Stages for finding windows of `width` bytes that also occur in an earlier document."""

    width: int

    def __post_init__(self) -> None:
        if not PREFIX_BYTES < self.width < 2**15:
            raise ValueError(
                f"A repeat must have more than {PREFIX_BYTES} bytes, and under 32768"
            )

    def sample_keys(self, documents: Batches, one_in: int) -> Batches:
        """Yield the range partition `key` of entries sampled at a rate of about 1 / `one_in`."""
        for entries in self._entries(documents, one_in):
            yield pa.record_batch(
                {"key": _to_binary_array(_to_byte_matrix(_build_range_keys(entries)))}
            )

    def deal(self, documents: Batches, splitters: Sequence[bytes]) -> Batches:
        """Partition all entries by `splitters`, into one shuffle block per chunk and `bucket`."""
        sorted_splitters = _to_sorted_keys(splitters)
        for entries in self._entries(documents):
            yield self._parcels(
                entries, np.searchsorted(sorted_splitters, _build_range_keys(entries))
            )

    def deal_further(
        self, blocks: Batches, width: int, finer: int, buckets: int
    ) -> Batches:
        """Repartition one shard of a range of `width` buckets into subranges of `finer` buckets.

        The destination task within a subrange depends only on this task's bucket id, so a retried
        task routes every entry the same way.
        """
        bucket_id, entries, splitters = self._unpacked(blocks)
        if len(entries):
            subranges = np.searchsorted(splitters, _build_range_keys(entries))
            first_buckets = bucket_id - bucket_id % width + subranges * finer
            yield self._parcels(
                entries,
                first_buckets + bucket_id % np.minimum(finer, buckets - first_buckets),
            )

    def search_bucket(self, blocks: Batches) -> Batches:
        """Sort one bucket and yield the spans that also occur in an earlier document.

        Windows whose prefix spans a bucket boundary may have an earlier occurrence in another
        bucket. Their first document in this bucket is emitted with the `window` for later
        comparison.
        """
        _, entries, boundaries = self._unpacked(blocks)
        if not len(entries):
            return
        ranks = rank_strings(_to_byte_matrix(entries)[:, : self._offset("doc_id")])
        is_duplicate = _occurs_in_earlier_document(ranks, entries["doc_id"])
        duplicates = entries[is_duplicate]
        starts = duplicates["anchor"] - duplicates["lead"]
        yield _group_spans_by_document(
            duplicates["doc_id"], self._spans(starts, duplicates["windows"])
        )

        on_boundary = np.isin(
            _get_prefixes(entries["suffix"]), _get_prefixes(_to_byte_matrix(boundaries))
        )
        lcp_lengths = np.where(
            on_boundary, self.width, _neighbour_lcp_lengths(entries["suffix"], ranks)
        )
        # A window can equal another entry's only if that entry matches it from anchor to end.
        candidate_counts = np.clip(
            entries["lead"] + lcp_lengths - self.width + 1, 0, entries["windows"]
        )
        needs_check = ~is_duplicate & (candidate_counts > 0)
        yield from self._compare_windows(
            entries[needs_check],
            candidate_counts[needs_check],
            on_boundary[needs_check],
        )

    @property
    def _max_lead(self) -> int:
        return self.width - PREFIX_BYTES

    @property
    def _entry_type(self) -> np.dtype:
        """The structured dtype of an index entry.

        An entry represents `windows` consecutive windows, the first starting `lead` bytes before
        `anchor`. Bytes of `suffix` and `before` outside all of these windows are zeroed.
        """
        return np.dtype(
            [
                ("suffix", np.uint8, (self.width,)),
                ("before", np.uint8, (self._max_lead,)),
                ("lead", "<i2"),
                ("windows", "<i2"),
                ("doc_id", "<i8"),
                ("anchor", "<i4"),
            ]
        )

    def _offset(self, field: str) -> int:
        return self._entry_type.fields[field][1]

    def _parcels(self, entries: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize entries into one compressed shuffle block per bucket.

        `numbers` are stored separately from `texts` and byte-transposed for better compression.
        """
        compress = zstandard.ZstdCompressor().compress
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        sorted_entries = _to_byte_matrix(entries)[np.argsort(buckets, kind="stable")]
        texts, numbers = (
            np.split(columns, np.cumsum(sizes)[:-1])
            for columns in np.hsplit(sorted_entries, [self._offset("lead")])
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "texts": [compress(part.tobytes()) for part in texts],
                "numbers": [compress(part.T.tobytes()) for part in numbers],
            }
        )

    def _unpacked(self, blocks: Batches) -> tuple[int, np.ndarray, np.ndarray]:
        """Deserialize a task's shuffle blocks into its `bucket`, entries and `splitters`."""
        decompress = zstandard.ZstdDecompressor().decompress
        text_bytes = self._offset("lead")
        bucket, buffer, splitters = 0, bytearray(), []
        for batch in blocks:
            for bucket, *payloads, keys in zip(*batch.to_pydict().values()):
                if keys is not None:
                    splitters += keys
                    continue
                texts, numbers = (
                    np.frombuffer(decompress(payload), np.uint8) for payload in payloads
                )
                texts = texts.reshape(-1, text_bytes)
                buffer += np.hstack(
                    [texts, numbers.reshape(-1, len(texts)).T]
                ).tobytes()
        return (
            bucket,
            np.frombuffer(buffer, self._entry_type),
            _to_sorted_keys(splitters),
        )

    def _entries(self, documents: Batches, one_in: int = 1) -> Iterator[np.ndarray]:
        """Yield all entries, or a sample, in chunks of bounded size regardless of text length."""
        for batch in documents:
            data, offsets = get_string_buffers(batch["text"])
            window_stops = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
            for low in range(0, len(data), MAX_BATCH_BYTES):
                range_starts, range_stops = np.clip(
                    [offsets[:-1] - low, window_stops - low], 0, MAX_BATCH_BYTES
                )
                if not len(
                    starts := concat_ranges(range_starts, range_stops - range_starts)
                ):
                    continue
                entries = self._describe(
                    data[low : low + starts[-1] + self.width], starts, one_in
                )
                doc_indices = (
                    np.searchsorted(offsets - low, entries["anchor"], "right") - 1
                )
                entries["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
                entries["anchor"] += low - offsets[doc_indices]
                yield entries

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each position, breaking ties by leftmost position."""
        byte_ngrams = np.ndarray(len(data) - PREFIX_BYTES + 1, "<u8", data, strides=1)
        anchors = []
        for low in range(0, len(data) - self.width + 1, _ANCHORS_PER_BATCH):
            high = low + _ANCHORS_PER_BATCH + self._max_lead
            hashes = byte_ngrams[low:high] * _ANCHOR_MULTIPLIER
            rolling_min = hashes & ~_POSITION_MASK | np.arange(
                low, low + len(hashes), dtype=np.uint64
            )
            covered = 1
            while step := min(covered, self._max_lead + 1 - covered):
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                covered += step
            anchors.append(rolling_min & _POSITION_MASK)
        return np.concatenate(anchors).view(np.int64)

    def _describe(
        self, data: np.ndarray, starts: np.ndarray, one_in: int
    ) -> np.ndarray:
        """Build one entry for each run of windows, given by their `starts`, sharing an anchor."""
        anchors = self._anchors(data)[starts]
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        is_sampled = mix64(run_starts + len(data)) % one_in == 0
        window_counts = np.diff(run_starts, append=len(starts))[is_sampled]
        run_starts = run_starts[is_sampled]
        anchors, lead = anchors[run_starts], anchors[run_starts] - starts[run_starts]
        windows_by_end = sliding_window_view(np.pad(data, self.width), self.width)
        # Row n of `head_masks` keeps all but the last n bytes; of `tail_masks`, only the last n.
        head_masks = sliding_window_view(
            np.repeat(np.uint8([255, 0]), self.width), self.width
        )
        tail_masks = sliding_window_view(
            np.repeat(np.uint8([0, 255]), self.width), self.width
        )

        entries = np.empty(len(run_starts), self._entry_type)
        entries["suffix"] = (
            windows_by_end[anchors + self.width] & head_masks[lead - window_counts + 1]
        )
        entries["before"] = (windows_by_end[anchors] & tail_masks[lead])[
            :, PREFIX_BYTES:
        ]
        entries["lead"], entries["windows"], entries["anchor"] = (
            lead,
            window_counts,
            anchors,
        )
        return entries

    def _compare_windows(
        self, entries: np.ndarray, candidate_counts: np.ndarray, on_boundary: np.ndarray
    ) -> Batches:
        """Expand the first `candidate_counts` windows of each entry and sort them to find repeats.

        Equal windows have equal leads, so processing a few leads at a time bounds memory usage.
        """
        context = np.hstack([entries["before"], entries["suffix"]])
        windows_by_lead = sliding_window_view(context, self.width, axis=1)[:, ::-1]
        lead_stops = entries["lead"].astype(np.int64) + 1
        lead_starts = lead_stops - candidate_counts
        start_counts = np.bincount(lead_starts, minlength=self.width)
        stop_counts = np.bincount(lead_stops, minlength=self.width)
        for chunk in bounded_slices(
            np.cumsum(start_counts - stop_counts), _WINDOWS_PER_SORT
        ):
            lows, highs = np.clip([lead_starts, lead_stops], chunk.start, chunk.stop)
            entry_indices = counts_to_run_ids(highs - lows)
            leads = concat_ranges(lows, highs - lows)
            windows = windows_by_lead[entry_indices, leads]
            doc_ids = entries["doc_id"][entry_indices]
            spans = self._spans(entries["anchor"][entry_indices] - leads, 1)
            ranks = rank_strings(windows)
            is_duplicate = _occurs_in_earlier_document(ranks, doc_ids)
            yield _group_spans_by_document(doc_ids[is_duplicate], spans[is_duplicate])

            unresolved = np.flatnonzero(on_boundary[entry_indices] & ~is_duplicate)
            representatives, span_lists = _group_by_key(
                ranks[unresolved], spans[unresolved]
            )
            representatives = unresolved[representatives]
            yield _build_match_batch(
                doc_ids[representatives],
                span_lists,
                _to_binary_array(windows[representatives]),
            )

    def _spans(self, starts: np.ndarray, window_counts: np.ndarray | int) -> np.ndarray:
        starts = starts.astype(np.int64)
        return starts << 32 | (starts + window_counts + self.width - 1)


def merge_spans(documents: Batches) -> Batches:
    """Merge each document's packed `spans` into sorted, maximal byte ranges."""
    for batch in documents:
        for rows in bounded_slices(
            batch["spans"].value_lengths().to_numpy(), _WINDOWS_PER_SORT
        ):
            span_lists = batch["spans"][rows]
            spans, doc_indices = (
                span_lists.flatten().to_numpy(),
                span_lists.value_parent_indices().to_numpy(),
            )
            starts, stops = (
                np.sort(doc_indices << 32 | bounds)
                for bounds in np.divmod(spans, 1 << 32)
            )
            gaps = np.flatnonzero(starts[1:] > stops[:-1])
            starts = starts[np.append(0, gaps + 1)]
            stops = stops[np.append(gaps, -1)]
            bounds = [starts.astype(np.int32), stops.astype(np.int32)]
            ranges = pa.StructArray.from_arrays(bounds, ["start", "stop"])
            merged = to_list_array(np.bincount(starts >> 32), ranges)
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "spans": merged})


def remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.Array:
    """Return the bytes of non-null `texts` outside their `spans`.

    With `whole_characters`, spans are first widened to UTF-8 character boundaries.
    """
    data, offsets = get_string_buffers(texts)
    text_starts = offsets[spans.value_parent_indices().to_numpy()]
    starts, stops = (
        text_starts + bounds.to_numpy() for bounds in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        while is_continuation[starts].any() or is_continuation[stops].any():
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]
    deltas = np.zeros(len(data) + 1, np.int8)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, stops, 1)
    is_kept = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    return to_binary_array(data[is_kept], counts_to_offsets(is_kept)[offsets]).cast(
        pa.binary()
    )


def _to_sorted_keys(splitters: Sequence[bytes]) -> np.ndarray:
    return np.sort(np.array(splitters, RANGE_KEY_DTYPE))


def _compute_salts(entries: np.ndarray) -> np.ndarray:
    return mix64(mix64(entries["doc_id"]) + entries["anchor"].astype(np.uint64))


def _build_range_keys(entries: np.ndarray) -> np.ndarray:
    salts = _to_byte_matrix(_compute_salts(entries).astype(">u8"))
    return (
        np.hstack([entries["suffix"][:, :PREFIX_BYTES], salts])
        .view(RANGE_KEY_DTYPE)
        .ravel()
    )


def _get_prefixes(strings: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(strings[:, :PREFIX_BYTES]).view(f"S{PREFIX_BYTES}").ravel()
    )


def _occurs_in_earlier_document(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    first_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, ranks, np.ascontiguousarray(doc_ids))
    return doc_ids > first_doc_ids[ranks]


def _neighbour_lcp_lengths(suffixes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) length with any entry of another rank."""
    index_by_rank = np.full(len(ranks), -1)
    index_by_rank[ranks] = np.arange(len(ranks))
    distinct_ranks = np.flatnonzero(index_by_rank >= 0)
    sorted_suffixes = suffixes[index_by_rank[distinct_ranks]]
    mismatches = np.ones((len(distinct_ranks) - 1, suffixes.shape[1] + 1), bool)
    mismatches[:, :-1] = sorted_suffixes[1:] != sorted_suffixes[:-1]
    adjacent_lcp = np.pad(mismatches.argmax(axis=1), 1)
    max_lcp = np.zeros(len(ranks), np.int64)
    max_lcp[distinct_ranks] = np.maximum(adjacent_lcp[:-1], adjacent_lcp[1:])
    return max_lcp[ranks]


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a representative index and the list of values for each distinct key."""
    order = np.argsort(keys)
    _, sizes = np.unique(keys[order], return_counts=True)
    return order[counts_to_offsets(sizes)[:-1]], to_list_array(sizes, values[order])


def _group_spans_by_document(doc_ids: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    representatives, span_lists = _group_by_key(doc_ids, spans)
    return _build_match_batch(
        doc_ids[representatives],
        span_lists,
        pa.nulls(len(representatives), pa.binary()),
    )


def _build_match_batch(
    doc_ids: np.ndarray, spans: pa.ListArray, windows: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "spans": spans, "window": windows})


def _to_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    buffer = pa.py_buffer(rows.tobytes())
    fixed_width = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, buffer]
    )
    return fixed_width.cast(pa.binary())
