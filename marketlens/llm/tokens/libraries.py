"""Tokenizer adapters that split text into pre-tokens and count the tokens in each.

The counts for a text's pre-tokens sum to the underlying library's count for the whole text,
without BOS, EOS or other automatically added special tokens, truncation or padding.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, normalizers

from marketlens.llm.tokens.pretokens import (
    ALPHANUMERIC,
    BYTE_LEVEL_PATTERN,
    RegexPreTokenizer,
)

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_PLAIN_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# Sentinel for a special token, which counts as one token. Real pre-tokens are never empty.
_SPECIAL_TOKEN_PLACEHOLDER = ""
_SPACE_MARKER = "\u2581"
_SPACE_PREFIXED_WORD_PATTERN = re.compile(f"[ {_SPACE_MARKER}]+[^ {_SPACE_MARKER}]*")


class JsonTokenizer:
    """Adapter for a Hugging Face `tokenizers` `.json` file. Special tokens in a text count as one each."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        unsupported_options = ["single_word", "lstrip", "rstrip"]
        if config["normalizer"]:
            unsupported_options.append("normalized")
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ):
            raise ValueError(
                "Added tokens whose match depends on their context are not supported"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._splitter = None
        is_byte_level = (
            _PLAIN_BYTE_LEVEL_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
        )
        if is_byte_level and not config["normalizer"]:
            # The library's own pre-tokenizer tracks offsets, which makes it several times slower.
            alphanumeric_filter = normalizers.Replace(Regex(f"[^{ALPHANUMERIC}]+"), "")
            self._splitter = RegexPreTokenizer(
                BYTE_LEVEL_PATTERN, alphanumeric_filter.normalize_str
            )

    def split(self, text: str) -> Iterable[str]:
        """Split `text` into pre-tokens, with the special token placeholders last."""
        segments = self._specials.split(text)
        split = self._splitter.split if self._splitter else self._split_by_library
        return chain(
            chain.from_iterable(map(split, segments)),
            [_SPECIAL_TOKEN_PLACEHOLDER] * (len(segments) - 1),
        )

    def lengths(self, pretokens: Iterable[str]) -> list[int]:
        """Return the token count of each pre-token."""
        if self._splitter:
            pretokens = (
                str(pretoken.encode(), "latin-1").translate(_BYTE_ALPHABET)
                for pretoken in pretokens
            )
        tokenize = self._tokenizer.model.tokenize
        return [
            1 if pretoken == _SPECIAL_TOKEN_PLACEHOLDER else len(tokenize(pretoken))
            for pretoken in pretokens
        ]

    def _split_by_library(self, text: str) -> Iterator[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        pretokens = (
            (pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else [text]
        )
        return filter(None, pretokens)


class SentencePieceTokenizer:
    """Adapter for a SentencePiece `.model` file with no normalization and no multi-word pieces."""

    def __init__(self, content: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        probe_text = "A  \ufb01\n "
        if has_multiword_pieces or processor.normalize(
            probe_text
        ) != f" {probe_text}".replace(" ", _SPACE_MARKER):
            raise ValueError("This model's tokens cannot be counted word by word")

    def split(self, text: str) -> Iterable[str]:
        """Split `text` into words with their leading spaces, prepending one as the library does."""
        return (
            match[0]
            for match in _SPACE_PREFIXED_WORD_PATTERN.finditer(text and f" {text}")
        )

    def lengths(self, pretokens: Iterable[str]) -> list[int]:
        """Return the token count of each pre-token."""
        return [
            len(self._processor.encode(pretoken[1:])) or 1 for pretoken in pretokens
        ]


def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a `.json` or `.model` tokenizer from the driver's local file system."""
    file = Path(path)
    classes_by_suffix = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if file.suffix not in classes_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return classes_by_suffix[file.suffix](file.read_bytes())
