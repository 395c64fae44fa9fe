"""Helpers for tasks that work on Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Limit the text per batch, since a task's working memory is many times the size of its input text.
MAX_BATCH_BYTES = 2 << 20


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`, or a single oversized item."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        upper_bound = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, upper_bound, "right"))
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `MAX_BATCH_BYTES` each, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each has about `MAX_BATCH_BYTES` in its `text` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            yield batch[row_slice]


def rebatch_by_list_size(
    batches: Iterable[pa.RecordBatch], list_column: str, limit: int
) -> Batches:
    """Rebatch rows to about `limit` items in `list_column` per batch, and at most twice that."""
    buffered, buffered_items = [], 0
    for batch in batches:
        sizes = batch[list_column].value_lengths().to_numpy() + 1
        for row_slice in bounded_slices(sizes, limit):
            buffered.append(batch[row_slice])
            buffered_items += int(sizes[row_slice].sum())
            if buffered_items >= limit:
                yield pa.concat_batches(buffered)
                buffered, buffered_items = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap `data` as a zero-copy binary array. `offsets` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists with the lengths in `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that equal an earlier value."""
    codes = factorize(values)
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]
