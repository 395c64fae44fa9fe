"""Language-agnostic features of a line and its two neighbours, used by the quality model."""

import string

import numpy as np
import pyarrow.compute as pc

from marketlens.llm.arrays import get_string_buffers, is_duplicate
from marketlens.llm.words import Lines, Words

# Byte classes whose frequencies in a line are features. All other bytes fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|",
    b"#*$%&<>",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_SENTENCE_END_BYTES = list(b".!?\"'")


def line_lengths(lines: Lines) -> np.ndarray:
    """Return each line's length in characters, used as its weight in the document score."""
    return pc.utf8_length(lines.contents).to_numpy()


def compute_line_features(lines: Lines) -> np.ndarray:
    """One row per line, of figures that lie roughly between 0 and 1."""
    data, offsets = get_string_buffers(pc.ascii_trim_whitespace(lines.contents))
    byte_lengths = np.diff(offsets)
    words = Words.of(lines.contents)
    line_word_keys = words.text_no << 32 | words.codes
    features = [
        np.sqrt(_count_byte_classes(data, byte_lengths) / byte_lengths[:, None]),
        np.minimum(np.log(byte_lengths) / 8, 1),
        np.minimum(np.log(byte_lengths / words.per_text) / 4, 1),
        np.isin(data[offsets[1:] - 1], _SENTENCE_END_BYTES),
        words.total(np.diff(line_word_keys, prepend=-1) == 0) / words.per_text,
        words.total(_is_repeated_in_window(words)) / words.per_text,
        lines.repeated(),
    ]
    return np.column_stack(features)


def add_neighbour_features(features: np.ndarray, text_no: np.ndarray) -> np.ndarray:
    """Append feature deltas and presence flags for the previous and next lines, and a bias term."""
    same_text = (text_no[1:] == text_no[:-1])[:, None]
    deltas = np.hstack([np.diff(features, axis=0) * same_text, same_text])
    prev_deltas, next_deltas = np.zeros((2, len(features), deltas.shape[1]))
    prev_deltas[1:], next_deltas[:-1] = deltas, deltas
    return np.column_stack([features, prev_deltas, next_deltas, np.ones(len(features))])


def _count_byte_classes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    class_lookup = np.full(256, _NUM_BYTE_CLASSES - 1, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        class_lookup[list(members)] = class_id
    bins = np.repeat(np.arange(len(lengths)) * _NUM_BYTE_CLASSES, lengths)
    bins += class_lookup[data]
    return np.bincount(bins, minlength=len(lengths) * _NUM_BYTE_CLASSES).reshape(
        -1, _NUM_BYTE_CLASSES
    )


def _is_repeated_in_window(words: Words, window_size: int = 32) -> np.ndarray:
    """Flag duplicate words within tumbling windows of each line, to avoid line-length bias."""
    line_starts = np.cumsum(words.per_text) - words.per_text
    positions = np.arange(len(words.codes))
    window_starts = positions - (positions - line_starts[words.text_no]) % window_size
    return is_duplicate(window_starts << 32 | words.codes)
