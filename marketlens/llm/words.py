"""Vectorized word tokenization, line splitting and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketlens.llm.arrays import (
    factorize,
    counts_to_offsets,
    concat_ranges,
    mix64,
    is_duplicate,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, each with its `text_no` and `vocabulary` index."""

    text_no: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        words, text_no = _flatten_non_empty(pc.ascii_split_whitespace(texts))
        encoded = words.dictionary_encode()
        word_counts = np.bincount(text_no, minlength=len(texts))
        return cls(text_no, encoded.indices.to_numpy(), encoded.dictionary, word_counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the integer `word_values`, one per word, for each text."""
        return np.bincount(self.text_no, word_values, len(self.per_text)).astype(
            np.int64
        )

    def window_hashes(self, width: int, window_counts: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first `window_counts` windows of `width` words.

        A window that would extend past the end of its text is truncated to the remaining words.
        """
        padded_offsets = counts_to_offsets(self.per_text + width)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.per_text)] = hash_strings(
            self.vocabulary
        )[self.codes]
        rolling_hashes = padded_hashes
        for shift in range(1, width):
            rolling_hashes = (
                rolling_hashes[:-1] * _ROLLING_HASH_MULTIPLIER + padded_hashes[shift:]
            )
        return mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], window_counts)])


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts, in order, each with its `text_no`."""

    text_no: np.ndarray
    contents: pa.Array
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split non-null texts on line feeds."""
        lines, text_no = _flatten_non_empty(pc.split_pattern(texts, "\n"))
        is_non_blank = ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)
        line_counts = np.bincount(text_no[is_non_blank], minlength=len(texts))
        return cls(text_no[is_non_blank], lines.filter(is_non_blank), line_counts)

    def repeated(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line of the same text."""
        return is_duplicate(self.text_no << 32 | factorize(self.contents))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _flatten_non_empty(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    parts = split_texts.flatten()
    is_non_empty = pc.binary_length(parts).to_numpy() > 0
    return (
        parts.filter(is_non_empty),
        split_texts.value_parent_indices().to_numpy()[is_non_empty],
    )
