"""Test that SentencePiece encoding and decoding match the sentencepiece library exactly."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketlens.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_round_trip
from marketlens.llm.tokens.piece_model import (
    TOKEN_IDS_TYPE,
    TokenizerMismatchError,
    PieceModel,
)
from marketlens.llm.tokens.pieces import SentencePieceCodec
from marketlens.llm.tokens.pretokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
    table,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "a",
    "e",
    "the",
    "ing",
    "=",
    "-",
    "\n",
    "<s>",
    "<0x41>",
    "я",
    "🙂",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join))
)
def test_encode_matches_library(model, library, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 265) | st.sampled_from([1, 2, 153, 132, 229, 29871]))
    )
)
def test_decode_matches_library(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, TOKEN_IDS_TYPE))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_tied_scores_merge_leftmost_first_for_any_word_length(model, library):
    texts = [
        unit * n for unit in (" ", "a", "=", "the", "ен") for n in [*range(70), 5000]
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_job_digests_match_library(spark, medium_dir, library):
    def build_expected_row(doc_id, ids):
        contents = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(content.encode()).hexdigest() for content in contents),
        )

    expected = [
        build_expected_row(doc_id, library.encode(text))
        for doc_id, text in load_sample_texts(medium_dir).items()
    ]
    assert collect_sorted_rows(piece_round_trip(spark, medium_dir)) == sorted(expected)


def test_round_trip_handles_edge_case_duplicate_and_very_long_rows(
    spark, model, library
):
    long_text = generate_random_text(random.Random(1), 5000) * 90
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (99, "twice"),
        (99, "twice"),
    ]
    codec = SentencePieceCodec(spark, model, checked=False)
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert collect_sorted_rows(codec.round_trip(documents(spark, rows))) == expected


def test_decodes_stored_token_ids(spark, model):
    codec = SentencePieceCodec(spark, model)
    [(_, ids)] = collect_sorted_rows(codec.encode(documents(spark, [(0, " a▁b")])))
    ids_df = table(spark, "n int, ids array<int>", enumerate([None, [], [1, *ids, 2]]))
    assert collect_sorted_rows(ids_df.select("n", codec.decode("ids"))) == [
        (0, ""),
        (1, ""),
        (2, " a b"),
    ]


@pytest.mark.parametrize("ids", [[-1], [32000], [None]])
def test_decode_rejects_out_of_vocabulary_ids(model, ids):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(pa.array([ids], TOKEN_IDS_TYPE))


def test_mismatch_error_includes_offending_text(model):
    texts = pa.array(["same", "other"])
    wrong_ids = model.encode(pa.array(["same", "else"]))
    with pytest.raises(TokenizerMismatchError, match="encodes.*other"):
        model.check_encoding(texts, wrong_ids)
    with pytest.raises(TokenizerMismatchError, match="decodes.*other"):
        model.check_decoding(wrong_ids, texts)


@pytest.mark.parametrize(
    "override",
    [b"\x12\x02\x18\x01", b"\x1a\x02\x20\x01"],
    ids=["unigram", "squeezing white space"],
)
def test_rejects_unsupported_models(override):
    # A field appended to a serialized protobuf message overrides the earlier value.
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(
            Path(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes() + override
        )
