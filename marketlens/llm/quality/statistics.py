"""Per-document text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    Batches,
    factorize,
    counts_to_offsets,
    concat_ranges,
    mix64,
    split_text_batches,
)
from marketlens.llm.words import Lines, Words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5


def count_texts(documents: Batches) -> Batches:
    """Replace the `text` column with the `COUNT_COLUMNS`. Runs on executors via `mapInArrow`.

    - `word_chars`: number of code points in words.
    - `n_symbols`: number of `#*$%&|<>` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a 5-gram that occurs more than once in the text.
    - `n_upper_words`: number of words with upper-case letters and no lower-case letters.
    """
    for batch in split_text_batches(documents):
        words, lines = Words.of(batch["text"]), Lines.of(batch["text"])
        vocab_stats = {
            "word_chars": pc.utf8_length(words.vocabulary),
            "n_symbols": pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN),
            "n_upper_words": pc.utf8_is_upper(words.vocabulary).cast(pa.int8()),
        }
        counts = {
            "n_words": words.per_text,
            "n_dup_lines": np.bincount(
                lines.text_no[lines.repeated()], minlength=len(batch)
            ),
            "n_repeat_words": words.total(_in_repeated_ngram(words)),
            **{
                name: words.total(values.to_numpy()[words.codes])
                for name, values in vocab_stats.items()
            },
        }
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            {**passthrough_columns, **{name: counts[name] for name in COUNT_COLUMNS}}
        )


def _in_repeated_ngram(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.per_text - _REPEAT_NGRAM_SIZE + 1, 0)
    starts = concat_ranges(counts_to_offsets(words.per_text)[:-1], ngram_counts)
    codes = factorize(
        words.window_hashes(_REPEAT_NGRAM_SIZE, ngram_counts)
        ^ mix64(words.text_no[starts])
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_covered[repeated_starts + offset] = True
    return is_covered
