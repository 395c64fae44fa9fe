"""Shuffle-free SentencePiece encoding and decoding of documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from marketlens.llm.arrays import (
    MAX_BATCH_BYTES,
    Batches,
    bounded_slices,
    split_text_batches,
)
from marketlens.llm.sharing import broadcast
from marketlens.llm.tables import text_or_empty
from marketlens.llm.tokens.piece_model import PieceModel

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"


class SentencePieceCodec:
    """Encodes and decodes text with a SentencePiece BPE model.

    If `checked` is true, every Arrow batch is validated against the `sentencepiece` library, and a
    mismatch fails the job with `TokenizerMismatchError`. Validation dominates the runtime, and
    memory usage for very long texts, so disable it once a model has been verified.
    """

    def __init__(
        self, spark: SparkSession, model: PieceModel, *, checked: bool = True
    ) -> None:
        self._model = broadcast(spark, model)
        self._checked = checked

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the `token_ids` of its full `text`, without BOS or EOS ids.

        Null or empty text yields no ids, and special token names are encoded as plain text. Every
        row produces an output row, including duplicates and null ids. Other columns are ignored.
        """
        return self._encode(documents, decode=False)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Like `encode`, but also decode the ids into a `decoded` column. U+2581 becomes a space."""
        return self._encode(documents, decode=True)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to text. A null list yields an empty string; an out-of-range id fails the job."""
        model_bc, checked = self._model, self._checked

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            chunks = (
                id_lists[rows] for rows in bounded_slices(lengths, MAX_BATCH_BYTES)
            )
            return pa.concat_arrays(
                [_decode_batch(model_bc.value, chunk, checked) for chunk in chunks]
            )

        return decode(token_ids)

    def _encode(self, documents: DataFrame, *, decode: bool) -> DataFrame:
        model_bc, checked = self._model, self._checked

        def encode_batches(batches: Batches) -> Batches:
            model = model_bc.value
            for batch in split_text_batches(batches):
                columns = {
                    "doc_id": batch["doc_id"],
                    "token_ids": model.encode(batch["text"]),
                }
                if checked:
                    model.check_encoding(batch["text"], columns["token_ids"])
                if decode:
                    columns["decoded"] = _decode_batch(
                        model, columns["token_ids"], checked
                    )
                yield pa.record_batch(columns)

        texts_df = documents.select(col("doc_id").cast("bigint"), text_or_empty())
        return texts_df.mapInArrow(
            encode_batches,
            f"{_ENCODED_SCHEMA}, decoded string" if decode else _ENCODED_SCHEMA,
        )


def _decode_batch(
    model: PieceModel, id_lists: pa.ListArray, checked: bool
) -> pa.StringArray:
    texts = model.decode(id_lists)
    if checked:
        model.check_decoding(id_lists, texts)
    return texts
