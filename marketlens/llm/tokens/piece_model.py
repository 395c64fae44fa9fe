"""Vectorized encoding and decoding of Arrow arrays with a SentencePiece BPE model.

SentencePiece represents a space as U+2581 and cannot distinguish the two, so this module treats
both as a space. Text is split between any two bytes that are never adjacent within a piece. No
merge can cross such a boundary, so the resulting words are deduplicated and encoded independently.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from marketlens.llm.arrays import (
    MAX_BATCH_BYTES,
    bounded_slices,
    to_binary_array,
    get_string_buffers,
    to_list_array,
    counts_to_offsets,
    is_duplicate,
)
from marketlens.llm.tokens.agenda import GAP, MergeScheduler

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# These texts encode differently if a model normalizes, marks spaces another way or is not BPE.
_PROBE_TEXTS = ["  A  ﬁ \t\n ", "uncharacteristically tokenizable thisisnotaword 2024"]


class TokenizerMismatchError(RuntimeError):
    """Raised when a result differs from that of the reference `sentencepiece` library."""


class PieceModel:
    """A BPE model with byte fallback and no normalization other than prepending a space.

    Any other kind of model raises `ValueError`.
    """

    def __init__(self, content: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=content)
        ids = list(range(len(processor)))
        raw_pieces = processor.id_to_piece(ids)
        self._is_control = np.array(processor.is_control(ids))
        is_special = (
            self._is_control | processor.is_byte(ids) | processor.is_unknown(ids)
        )
        piece_to_id = {
            raw_pieces[i].replace(_SPACE_MARK, " "): i for i in ids if not is_special[i]
        }
        self._agenda = MergeScheduler(piece_to_id, processor.get_score(ids))
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

        code_point_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, GAP)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        # Byte pairs that may be adjacent within a word. UTF-8 continuation bytes can follow any byte.
        self._may_follow = np.zeros((256, 256), bool)
        self._may_follow[:, 0x80:0xC0] = True
        for content in map(str.encode, piece_to_id):
            self._may_follow[list(content[:-1]), list(content[1:])] = True

        # Decoding table: every id's mid-text surface form, followed by every id's start-of-text form.
        special_forms = {
            i: processor.decode([i]).encode() for i in ids if is_special[i]
        }
        special_forms |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        inner_forms = special_forms | {
            i: piece.encode() for piece, i in piece_to_id.items()
        }
        leading_forms = special_forms | {
            i: piece.removeprefix(" ").encode() for piece, i in piece_to_id.items()
        }
        self._surfaces = pa.array(
            [forms[i] for forms in (inner_forms, leading_forms) for i in ids]
        )

        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError("The model must fall back on bytes for unknown characters")
        if self.encode(pa.array(_PROBE_TEXTS)).to_pylist() != processor.encode(
            _PROBE_TEXTS
        ):
            raise ValueError(
                "The model must be of the type BPE, and must not normalise texts"
            )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file from the driver's local file system."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, without BOS or EOS ids."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, text_offsets = get_string_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_follow.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries)
        encoded_chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for word_slice in bounded_slices(np.diff(boundaries), MAX_BATCH_BYTES):
            dict_encoded = words[word_slice].dictionary_encode()
            encoded_chunks.append(
                self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            )
        ids_per_word = pa.concat_arrays(encoded_chunks)
        offsets = ids_per_word.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids_per_word.values)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, raising `ValueError` for a null or out-of-range id.

        Null lists and BOS/EOS ids decode to the empty string, and each invalid UTF-8 byte to U+FFFD.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_control)
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError(
                f"Token ids must not be null, and must lie between 0 and {vocab_size - 1}"
            )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_control = self._is_control[ids]
        # A multi-byte character cannot span a control id, so texts are decoded in segments.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control) + 1)
        segment_starts = boundaries[:-1][~is_control[boundaries[:-1]]]
        form_indices = ids.copy()
        form_indices[
            segment_starts[
                ~is_duplicate(np.searchsorted(offsets, segment_starts, "right"))
            ]
        ] += vocab_size
        segments = pc.binary_join(
            to_list_array(np.diff(boundaries), self._surfaces.take(form_indices)), b""
        )
        segments_per_text = np.diff(np.searchsorted(boundaries, offsets))
        return pc.binary_join(
            to_list_array(segments_per_text, _to_string_array(segments)), ""
        )

    def check_encoding(self, texts: pa.Array, id_lists: pa.ListArray) -> None:
        """Raise `TokenizerMismatchError` unless `sentencepiece` encodes `texts` as `id_lists`."""
        expected = self._library.encode(texts.to_pylist(), num_threads=1)
        _check_matches_reference(
            "encodes", texts, id_lists, pa.array(expected, TOKEN_IDS_TYPE)
        )

    def check_decoding(self, id_lists: pa.ListArray, texts: pa.StringArray) -> None:
        """Raise `TokenizerMismatchError` unless `sentencepiece` decodes `id_lists` as `texts`."""
        rows = id_lists.to_numpy(zero_copy_only=False)
        expected = [
            "" if ids is None else self._library.decode(ids.tolist()) for ids in rows
        ]
        _check_matches_reference(
            "decodes", texts, texts, pa.array(expected, pa.string())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Map each character to its piece, or to byte tokens that never merge, then apply BPE."""
        data, offsets = get_string_buffers(words)
        is_char_start = data & 0xC0 != 0x80
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32le"), "<u4")
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        is_symbol = is_char_start | (char_ids == GAP)
        symbols = np.where(char_ids == GAP, self._byte_ids[data], char_ids)[is_symbol]
        offsets = counts_to_offsets(is_symbol)[offsets]
        merged = self._agenda.merge(symbols, np.diff(offsets))
        is_token = merged != GAP
        return to_list_array(
            np.diff(counts_to_offsets(is_token)[offsets]),
            merged[is_token].astype(np.int32),
        )


def _to_string_array(values: pa.BinaryArray) -> pa.StringArray:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array(_ESCAPED_BYTE.sub("�", text) for text in escaped)


def _check_matches_reference(
    operation: str, texts: pa.Array, actual: pa.Array, expected: pa.Array
) -> None:
    if not actual.equals(expected):
        text = next(
            text
            for text, result, reference in zip(texts, actual, expected)
            if result != reference
        )
        raise TokenizerMismatchError(
            f"The library {operation} this text differently: {text.as_py()[:200]!r}"
        )
