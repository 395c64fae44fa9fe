"""Pre-tokenization: splitting text into substrings that a tokenizer encodes independently."""

import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ALPHANUMERIC = r"\p{L}\p{N}"

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_UNICODE_NONCHARACTER = "\uffff"
_PRETOKENS_PER_BATCH = 1 << 19


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {_TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class RegexPreTokenizer:
    """Splits text by `pattern` exactly as a tokenizer library does.

    The library may use an older Unicode version than Python's `regex`. `keep_alphanumerics` must
    return the characters of a text that the library classifies as letters or numbers. Any other
    alphanumerics are treated as unassigned code points, as they are in the library.
    """

    def __init__(self, pattern: str, keep_alphanumerics: Callable[[str], str]) -> None:
        self._pattern = regex.compile(pattern)
        all_chars = str(
            np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32le", "ignore"
        )
        alphanumerics = regex.sub(f"[^{ALPHANUMERIC}]+", "", all_chars)
        self._too_new = frozenset(alphanumerics) - frozenset(
            keep_alphanumerics(alphanumerics)
        )
        self._masks = dict.fromkeys(map(ord, self._too_new), _UNICODE_NONCHARACTER)

    def split(self, text: str) -> Iterable[str]:
        """Return the pattern's matches in `text`. Long texts are matched lazily."""
        all_chars_known = text.isascii() or self._too_new.isdisjoint(text)
        if (
            all_chars_known
            and len(text) <= _PRETOKENS_PER_BATCH
            and not self._pattern.groups
        ):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            text if all_chars_known else text.translate(self._masks)
        )
        return (text[match.start() : match.end()] for match in matches)


def iter_pretoken_batches(
    texts: Iterable[Iterable[str]],
) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Yield size-limited `(text_indices, pretokens)` batches from pre-tokenized texts.

    Pre-tokens are dictionary-encoded, so each distinct value needs only one lookup per batch.
    """
    pretokens, text_indices, counts = [], [], []
    for text_index, remaining in enumerate(map(iter, texts)):
        while chunk := list(islice(remaining, _PRETOKENS_PER_BATCH - len(pretokens))):
            pretokens += chunk
            text_indices.append(text_index)
            counts.append(len(chunk))
            if len(pretokens) == _PRETOKENS_PER_BATCH:
                yield _build_batch(pretokens, text_indices, counts)
                pretokens, text_indices, counts = [], [], []
    if pretokens:
        yield _build_batch(pretokens, text_indices, counts)


def _build_batch(
    pretokens: list[str], text_indices: list[int], counts: list[int]
) -> tuple[np.ndarray, pa.DictionaryArray]:
    return (
        np.repeat(text_indices, counts),
        pa.array(pretokens, pa.large_string()).dictionary_encode(),
    )
