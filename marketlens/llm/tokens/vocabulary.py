"""A byte-level BPE vocabulary that encodes pre-tokens to ids and decodes ids to bytes."""

import base64
import heapq
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from marketlens.llm.arrays import get_string_buffers, to_list_array, counts_to_offsets
from marketlens.llm.tokens.hash_table import MISSING, HashTable
from marketlens.llm.tokens.pretokens import (
    ALPHANUMERIC,
    BYTE_LEVEL_PATTERN,
    RegexPreTokenizer,
    iter_pretoken_batches,
)

# Pre-tokens up to this many bytes use the vectorized merge, whose cost is quadratic in their length.
_SHORT_PIECE_BYTES = 48


class Vocabulary:
    """BPE tokens with their `ranks`, which also serve as ids, and a pre-tokenization `pattern`.

    A pre-token that is already in the vocabulary maps directly to its id. Any other is split into
    bytes, and the adjacent pair forming the lowest-ranked token is merged repeatedly, leftmost first.
    """

    def __init__(
        self, ranks: dict[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
    ) -> None:
        self.splitter = RegexPreTokenizer(pattern, _keep_tiktoken_alphanumerics)
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._joins = HashTable(
            np.uint64(list(merges)), np.int32(list(merges.values()))
        )

    @classmethod
    def load(cls, path: str, pattern: str = BYTE_LEVEL_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file from the driver's local file system."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Iterable[Iterable[str]], n_texts: int) -> pa.ListArray:
        """Return the token ids for each of `n_texts` pre-tokenized texts."""
        ids = [pa.array([], pa.int32())]
        counts = np.zeros(n_texts)
        for text_indices, pretokens in iter_pretoken_batches(texts):
            encoded = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
            counts += np.bincount(
                text_indices, encoded.value_lengths().to_numpy(), n_texts
            )
            ids.append(encoded.flatten())
        return to_list_array(counts.astype(np.int64), pa.concat_arrays(ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the concatenated token bytes of each list. An out-of-range id raises an error."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        tokens = to_list_array(counts, self._tokens.take(id_lists.flatten()))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(pretokens)
        starts, sizes = offsets[:-1], np.diff(offsets)
        # A pre-token never has more tokens than bytes, so its ids can be written at its byte offset.
        ids = np.full(len(data), MISSING, np.int32)
        exact_match_ids = pc.index_in(pretokens.cast(pa.large_binary()), self._tokens)
        ids[starts] = exact_match_ids.fill_null(MISSING).to_numpy()
        needs_merge = ids[starts] == MISSING
        is_short = sizes <= _SHORT_PIECE_BYTES
        self._merge_short(
            data, starts[needs_merge & is_short], sizes[needs_merge & is_short], ids
        )
        for start, size in zip(
            starts[needs_merge & ~is_short], sizes[needs_merge & ~is_short]
        ):
            merged = self._merge_long(data[start : start + size].tobytes())
            ids[start : start + len(merged)] = merged
        return to_list_array(
            np.diff(counts_to_offsets(ids != MISSING)[offsets]), ids[ids != MISSING]
        )

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one pair in all pre-tokens of a width, then batch them with the next smaller width."""
        max_width = sizes.max(initial=1)
        active_starts = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_starts = starts[sizes == width]
            active_starts = np.concatenate([active_starts, new_starts])
            symbols = np.vstack(
                [symbols, self._byte_ids[data[new_starts[:, None] + columns]]]
            )
            pairs = symbols[:, :-1].astype(np.int64) << 32 | symbols[:, 1:]
            ranks = self._joins.get(pairs.view(np.uint64).ravel()).reshape(pairs.shape)
            rows = np.arange(len(active_starts))
            merge_positions = ranks.argmin(axis=1)
            merged_ids = ranks[rows, merge_positions]
            done = merged_ids == MISSING
            ids[active_starts[done, None] + columns] = symbols[done]
            symbols[rows, merge_positions] = merged_ids
            keep_mask = ~done[:, None] & (columns != merge_positions[:, None] + 1)
            active_starts = active_starts[~done]
            symbols = symbols[keep_mask].reshape(-1, width - 1)
        ids[active_starts] = symbols[:, 0]

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Apply BPE using a heap of candidate merges, tracking symbols by start and stop offset."""
        size, candidates = len(pretoken), []
        next_offset = list(range(1, size + 2))
        prev_offset = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := next_offset[start]) < size:
                stop = next_offset[middle]
                if (rank := self._ranks.get(pretoken[start:stop])) is not None:
                    heapq.heappush(candidates, (rank, start, middle, stop))

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, middle, stop = heapq.heappop(candidates)
            if next_offset[start] == middle and next_offset[middle] == stop:
                next_offset[start], next_offset[middle], prev_offset[stop] = (
                    stop,
                    None,
                    start,
                )
                push_candidate(prev_offset[start])
                push_candidate(start)
        spans = enumerate(next_offset[:size])
        return [
            self._ranks[pretoken[start:stop]]
            for start, stop in spans
            if stop is not None
        ]


def _keep_tiktoken_alphanumerics(text: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes",
        pat_str=f"[{ALPHANUMERIC}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return bytes(encoding.encode_ordinary(text)).decode()
