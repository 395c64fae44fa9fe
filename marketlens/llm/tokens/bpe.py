"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into chunks that are pre-tokenised by different tasks. A chunk may start in the
middle of a pre-token, but the split pattern is stateless: once a chunk's boundaries align with the
previous chunk's, they stay aligned. Both chunks contain the overlap, so both compute the same stitch
point (the later chunk's last safe boundary in the overlap), and the earlier chunk verifies that it
also has a boundary there.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    every,
    explode,
    flatten,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from marketlens.llm.arrays import (
    MAX_BATCH_BYTES,
    Batches,
    bounded_slices,
    split_text_batches,
)
from marketlens.llm.sharing import broadcast
from marketlens.llm.tables import text_or_empty
from marketlens.llm.tokens.pretokens import RegexPreTokenizer
from marketlens.llm.tokens.vocabulary import Vocabulary

# Number of trailing pre-tokens in a chunk that could split differently if the text continued.
_UNSAFE_PIECES = 3
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_CHUNK_SCHEMA = "doc_id bigint, digest binary, chunk_no int, is_last boolean"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every `chars` characters and extend `overlap` characters into the next chunk."""

    chars: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not _UNSAFE_PIECES < self.overlap <= self.chars:
            raise ValueError(
                f"The overlap must exceed {_UNSAFE_PIECES} and fit in a chunk"
            )

    def cut(self, documents: Batches) -> Batches:
        """Split each text into chunks. Runs on executors.

        The `digest` column distinguishes different texts that share an id.
        """
        for batch in split_text_batches(documents):
            row_indices, chunks = [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                starts = range(0, len(text) - self.overlap, self.chars)
                digest = xxh3_128_digest(text.encode())
                for chunk_no, start in enumerate(starts):
                    chunk = text[start : start + self.chars + self.overlap]
                    chunks.append((digest, chunk_no, start == starts[-1], chunk))
                    row_indices.append(row_index)
            digests, chunk_numbers, is_last_flags, texts = zip(*chunks)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "digest": digests,
                    "chunk_no": pa.array(chunk_numbers, pa.int32()),
                    "is_last": is_last_flags,
                    "text": texts,
                }
            )

    def own_pieces(
        self, pre_tokenizer: RegexPreTokenizer, text: str, chunk_no: int, is_last: bool
    ) -> tuple[list[str], bool]:
        """Return the pre-tokens between a chunk's stitch points and whether one ends at the second."""
        start = (
            _find_last_safe_boundary(pre_tokenizer, text[: self.overlap])
            if chunk_no
            else 0
        )
        pretokens = list(pre_tokenizer.split(text[start:]))
        if is_last:
            return pretokens, True
        stitch_pos = self.chars + _find_last_safe_boundary(
            pre_tokenizer, text[self.chars :]
        )
        end = len(text)
        while end > stitch_pos:
            end -= len(pretokens.pop())
        return (
            (pretokens, True)
            if end == stitch_pos
            else ([*pretokens, text[end:stitch_pos]], False)
        )


DEFAULT_CHUNKING = ChunkingConfig()


class BytePairCodec:
    """BPE encoder and decoder. The vocabulary's split pattern must cover every character."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._vocabulary = broadcast(spark, vocabulary)

    def encode(
        self, documents: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
    ) -> DataFrame:
        """Return `doc_id` and the `token_ids` of each row's full text, without special tokens.

        Texts that fit in one chunk are encoded without a shuffle. If a pre-token is too long for
        the overlap, so that two chunks cannot be stitched, the text is re-encoded without chunking.
        Null text is treated as empty. Every input row produces an output row, including duplicates
        and rows without an id.
        """
        return self._encode(documents, chunking, decode=False)

    def round_trip(
        self, documents: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
    ) -> DataFrame:
        """Like `encode`, but also decode the ids to a `decoded` column in the same Python worker."""
        return self._encode(documents, chunking, decode=True)

    def decode(self, token_ids: Column | str) -> Column:
        """Return the concatenated raw bytes of the tokens, or empty bytes for a null list.

        The result is binary because a partial token sequence may end mid-character.
        """
        vocab_bc = self._vocabulary

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            slices = _slice_id_lists(id_lists)
            return pa.concat_arrays(
                [vocab_bc.value.decode(id_lists[row_slice]) for row_slice in slices]
            )

        return decode(token_ids)

    def _encode(
        self, documents: DataFrame, chunking: ChunkingConfig, *, decode: bool
    ) -> DataFrame:
        vocab_bc = self._vocabulary
        decoded_field = ", decoded binary" if decode else ""

        def maybe_decode(batches: Batches) -> Batches:
            return _with_decoded(batches, vocab_bc.value) if decode else batches

        texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
        max_chunk_chars = chunking.chars + chunking.overlap
        # Check the byte length first: it is free, and skips the character count for most texts.
        is_long = (octet_length("text") > max_chunk_chars) & (
            length("text") > max_chunk_chars
        )
        short_docs = texts.filter(~is_long).mapInArrow(
            lambda batches: maybe_decode(_encode_documents(batches, vocab_bc.value)),
            _ENCODED_SCHEMA + decoded_field,
        )
        chunks = texts.filter(is_long).mapInArrow(
            chunking.cut, f"{_CHUNK_SCHEMA}, text string"
        )
        sorted_chunks = sort_array(collect_list(struct("chunk_no", "token_ids")))
        long_docs = (
            chunks.groupBy(*chunks.columns)
            .agg(count("*").alias("copies"))
            .mapInArrow(
                lambda batches: _encode_chunks(batches, vocab_bc.value, chunking),
                f"{_CHUNK_SCHEMA}, copies bigint, token_ids array<int>, stitched boolean",
            )
            .groupBy("doc_id", "digest", "copies")
            .agg(
                flatten(sorted_chunks["token_ids"]).alias("token_ids"),
                every("stitched").alias("stitched"),
            )
            .mapInArrow(
                lambda batches: maybe_decode(
                    _reencode_failed_documents(batches, vocab_bc.value)
                ),
                f"{_ENCODED_SCHEMA}, copies bigint{decoded_field}",
            )
            .withColumn("copies", explode(sequence(lit(1), "copies")))
        )
        return short_docs.unionByName(long_docs.drop("copies"))


def _find_last_safe_boundary(
    pre_tokenizer: RegexPreTokenizer, overlap_text: str
) -> int:
    return sum(map(len, list(pre_tokenizer.split(overlap_text))[:-_UNSAFE_PIECES]))


def _encode_documents(documents: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in split_text_batches(documents):
        token_ids = vocabulary.encode(
            map(vocabulary.splitter.split, batch["text"].tolist()), len(batch)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _encode_chunks(
    chunks: Batches, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> Batches:
    for batch in split_text_batches(chunks):
        rows = batch.select(["text", "chunk_no", "is_last"]).to_pylist()
        pretokens, stitched = zip(
            *(chunking.own_pieces(vocabulary.splitter, **row) for row in rows)
        )
        token_ids = vocabulary.encode(pretokens, len(batch))
        encoded = batch.drop_columns("text").append_column("token_ids", token_ids)
        yield encoded.append_column("stitched", pa.array(stitched))


def _reencode_failed_documents(documents: Batches, vocabulary: Vocabulary) -> Batches:
    """Re-encode texts that failed stitching. Their token ids are wrong but still decode to the text."""
    for batch in documents:
        results = batch.select(["doc_id", "token_ids", "copies"])
        yield results.filter(batch["stitched"])
        for row_index, stitched in enumerate(batch["stitched"].to_pylist()):
            if not stitched:
                failed_row = results.slice(row_index, 1)
                text = vocabulary.decode(failed_row["token_ids"])[0].as_py().decode()
                token_ids = vocabulary.encode([vocabulary.splitter.split(text)], 1)
                yield failed_row.set_column(1, "token_ids", token_ids)


def _with_decoded(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in batches:
        for row_slice in _slice_id_lists(batch["token_ids"]):
            yield batch[row_slice].append_column(
                "decoded", vocabulary.decode(batch["token_ids"][row_slice])
            )


def _slice_id_lists(id_lists: pa.ListArray) -> Iterator[slice]:
    return bounded_slices(
        id_lists.value_lengths().fill_null(0).to_numpy(), MAX_BATCH_BYTES // 4
    )
