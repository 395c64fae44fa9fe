"""Test that token counts and IDs match the reference libraries and decoding restores the text."""

import base64
import hashlib
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.tokens.bpe import BytePairCodec, ChunkingConfig
from marketlens.llm.tokens.counts import count_tokens
from marketlens.llm.tokens.hash_table import MISSING, HashTable
from marketlens.llm.tokens.pretokens import BYTE_LEVEL_PATTERN, get_tokenizer_path
from marketlens.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "l",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "1",
    "é",
    "語",
    "!",
    "▁",
    "࢏",
    "<s>",
]


@cache
def library_encoder(name):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": BYTE_LEVEL_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(150)))
            for _ in range(200)
        ),
        *(unit * 700 for unit in [" ", "a", "ab", "=", "\n ", "7", "語"]),
        generate_random_text(rng, 300).replace(" ", ""),
        generate_random_text(rng, 3000),
    ]
    return [(None, texts[-1]), *enumerate(texts), (len(texts) - 1, texts[-1])]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(queries.BPE_RANKS_FILE))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_library_with_small_table_and_cache(spark, rows, name):
    path = get_tokenizer_path(name)
    result_df = count_tokens(
        documents(spark, rows), path, table_size=50, cache_chars=99
    )
    reference_count = make_reference_token_counter(name)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(text.encode()), reference_count(text)) for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_chunked_encoding_matches_library_and_round_trips(spark, rows, name):
    codec = BytePairCodec(spark, Vocabulary.load(get_tokenizer_path(name)))
    encoded_df = codec.encode(
        documents(spark, rows), ChunkingConfig(chars=40, overlap=24)
    )
    actual = collect_sorted_rows(
        encoded_df.withColumn("decoded", codec.decode("token_ids"))
    )
    reference_encode = library_encoder(name)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    assert actual == [
        (doc_id, reference_encode(text), text.encode()) for doc_id, text in texts
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=30, max_size=60).map(
        "".join
    ),
    st.integers(4, 12),
)
def test_stitched_chunks_match_unchunked_pretokenization(vocabulary, text, overlap):
    chunking = ChunkingConfig(12, overlap)
    starts = range(0, len(text) - overlap, 12)
    chunks = [
        chunking.own_pieces(
            vocabulary.splitter,
            text[start : start + 12 + overlap],
            start,
            start == starts[-1],
        )
        for start in starts
    ]
    pretokens = [
        pretoken for chunk_pretokens, _ in chunks for pretoken in chunk_pretokens
    ]
    assert "".join(pretokens) == text
    if all(is_stitched for _, is_stitched in chunks):
        assert pretokens == list(vocabulary.splitter.split(text))


def test_ordinary_prose_chunks_are_always_stitched(vocabulary):
    text = generate_random_text(random.Random(2), 2000)
    chunking = ChunkingConfig(100, 64)
    chunks = (text[start : start + 164] for start in range(0, len(text) - 200, 100))
    assert all(
        chunking.own_pieces(vocabulary.splitter, chunk, 1, False)[1] for chunk in chunks
    )


def test_token_jobs_match_library_on_sample_and_very_long_documents(
    spark, small_dir, tmp_path, capsys
):
    texts = {**load_sample_texts(small_dir), 10**6: "so, it's 1 " * 200_000}
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    expected_ids = {
        doc_id: library_encoder(queries.BPE_RANKS_FILE)(texts[doc_id])
        for doc_id in sorted(texts)
    }

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_sorted_rows(queries.token_round_trip(spark, str(tmp_path))) == [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, token_ids in expected_ids.items()
    ]
    counts_df = queries.token_counts(spark, str(tmp_path))
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 1024)
        for doc_id, token_ids in expected_ids.items()
    ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_hash_table_finds_only_inserted_keys():
    keys = np.append(
        np.random.default_rng(1).integers(1, 2**64, 5000, np.uint64), np.uint64(0)
    )
    values = HashTable(keys[::2], np.arange(2501)).get(keys)
    assert values[::2].tolist() == list(range(2501))
    assert (values[1::2] == MISSING).all()
