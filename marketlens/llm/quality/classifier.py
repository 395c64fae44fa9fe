"""Score documents by the fraction of their text that lies in high-quality lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, lit, size, xxhash64

from marketlens.llm.arrays import (
    Batches,
    to_list_array,
    split_text_batches,
    slice_texts_by_bytes,
)
from marketlens.llm.quality.crf import LineSequences, LineField
from marketlens.llm.quality.line_features import compute_line_features, line_lengths
from marketlens.llm.tables import resolve_quality_labels, text_or_empty
from marketlens.llm.words import Lines
from marketlens.sources.scratch import scratch_tables

# Minimum score for a document to be classified as good.
MIN_SCORE = 0.3

_EXAMPLE_SCHEMA = (
    "doc_id bigint, good boolean, lengths array<int>, features array<double>"
)
_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted line-level CRF. Predictions depend only on the text and require no shuffle."""

    field: LineField

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 5000,
        max_lines: int = 200_000,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Fit on a seeded sample of labelled documents, capped by `max_documents` and `max_lines`.

        Null or conflicting labels and texts without words are ignored. Rows that share an id are
        deduplicated, keeping the greatest text. With no training examples, every line scores 0.5.
        """
        texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
        sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
        labelled = resolve_quality_labels(labels).join(
            texts.select("doc_id").distinct(), "doc_id"
        )
        with scratch_tables() as store:
            sampled_labels = store(labelled.orderBy(*sample_order).limit(max_documents))
            examples = store(
                texts.join(broadcast(sampled_labels), "doc_id")
                .groupBy("doc_id", "good")
                .agg(F.max("text").alias("text"))
                .mapInArrow(_extract_line_features, _EXAMPLE_SCHEMA)
            )
            # The unpartitioned window is safe: it processes at most `max_documents` narrow rows.
            within_line_limit = (
                examples.select("doc_id", size("lengths").alias("lines"))
                .filter(col("lines").between(1, max_lines))
                .select(
                    "doc_id",
                    F.sum("lines").over(Window.orderBy(*sample_order)).alias("lines"),
                )
                .filter(col("lines") <= max_lines)
            )
            sample = examples.join(
                broadcast(within_line_limit), "doc_id", "left_semi"
            ).toArrow()
        return cls(_fit_model(sample.sort_by("doc_id")))

    def assess(self, column: str = "text") -> Column:
        """Return a struct of the text's `line_marginals` and their weighted mean, `score`.

        Only lines containing a word are scored. Null text or text with no such lines scores 0.
        """
        model = self.field

        @arrow_udf("score double, line_marginals array<float>")
        def assess(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_texts(texts[rows], model)
                    for rows in slice_texts_by_bytes(texts)
                ]
            )

        return assess(text_or_empty(column))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving duplicates and all columns."""
        return documents.filter(self.assess()["score"] >= min_score)


def _extract_line_features(documents: Batches) -> Batches:
    for batch in split_text_batches(documents):
        lines = Lines.of(batch["text"])
        features = compute_line_features(lines)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "good": batch["good"],
                "lengths": to_list_array(lines.per_text, line_lengths(lines)),
                "features": to_list_array(
                    lines.per_text * features.shape[1], features.ravel()
                ),
            }
        )


def _fit_model(sample: pa.Table) -> LineField:
    lengths, features = (
        sample[name].combine_chunks() for name in ("lengths", "features")
    )
    n_features = compute_line_features(Lines.of(pa.array([""]))).shape[1]
    sequences = LineSequences(
        features.flatten().to_numpy().reshape(-1, n_features),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return LineField.fit(sequences, sample["good"].to_numpy())


def _score_texts(texts: pa.Array, model: LineField) -> pa.StructArray:
    lines = Lines.of(texts)
    sequences = LineSequences(
        compute_line_features(lines), line_lengths(lines), lines.per_text
    )
    marginals = model.marginals(sequences)
    marginals_by_text = to_list_array(lines.per_text, marginals.astype(np.float32))
    results = [sequences.weighted_means(marginals), marginals_by_text]
    return pa.StructArray.from_arrays(results, ["score", "line_marginals"])
