"""Exact substring deduplication across documents, using a distributed suffix array.

Suffixes are range-partitioned by their leading bytes using sampled splitters, and one task sorts
each partition with multikey quicksort. A very frequent substring spans several partitions, so
windows on partition boundaries are compared across partitions afterwards. The result is exact:
bytes are compared, not hashes.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.llm.arrays import slice_texts_by_bytes
from marketlens.llm.dedup.buckets import SuffixBuckets
from marketlens.llm.dedup.suffixes import SuffixIndex, remove_spans, merge_spans
from marketlens.llm.tables import deduplicate_by_id, stored_steps, text_or_empty
from marketlens.sources.scratch import materialize

MIN_BYTES = 50
# About 7 MB of text. A task needs roughly 500 bytes of memory per suffix in its bucket.
BUCKET_SUFFIXES = 400_000
# Maximum number of shuffle destinations per task. 100 TB of text needs three shuffle levels.
FAN_OUT = 512

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each document's `n_bytes`, the `spans` to remove and the remaining `kept_bytes`.

    A byte is removed if it lies in a substring of `min_bytes` that also occurs in a document with a
    smaller `doc_id`. Substrings are matched against the original input and never cross documents,
    so repeats within a single document are kept. Spans are the maximal runs of removed bytes, as
    UTF-8 offsets from `start` to `stop` (exclusive). Null text is treated as empty. Rows with a
    null id are dropped, and rows that share an id are deduplicated, keeping the greatest text.
    """
    texts = _texts(deduplicate_by_id(documents, "doc_id", "text"))
    buckets = SuffixBuckets(SuffixIndex(min_bytes), bucket_suffixes, fan_out)
    texts_with_spans = texts.join(_spans(texts, buckets), "doc_id", "left")
    kept_bytes = _remove_spans(col("text"), col("spans"), whole_characters=False)
    return texts_with_spans.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        coalesce(kept_bytes, col("text").cast("binary")).alias("kept_bytes"),
    )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans` from `text`, keeping all columns.

    A multi-byte character that overlaps a span is removed entirely. A document whose whole text is
    repeated is dropped, while one that was already null or empty is left unchanged.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    doc_spans = _spans(
        _texts(documents),
        SuffixBuckets(SuffixIndex(min_bytes), BUCKET_SUFFIXES, FAN_OUT),
    )
    has_no_spans = doc_spans["spans"].isNull()
    kept_bytes = _remove_spans(
        text_or_empty(), doc_spans["spans"], whole_characters=True
    )
    first_span = doc_spans["spans"][0]
    is_fully_repeated = first_span["stop"] - first_span["start"] == octet_length(
        text_or_empty()
    )
    return (
        documents.join(doc_spans, documents["doc_id"] == doc_spans["doc_id"], "left")
        .filter(has_no_spans | ~is_fully_repeated)
        .withColumn("text", coalesce(kept_bytes.cast("string"), "text"))
        .drop(doc_spans["doc_id"], doc_spans["spans"])
    )


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), text_or_empty())


def _spans(texts: DataFrame, buckets: SuffixBuckets) -> DataFrame:
    """Return the merged `spans` of documents with repeats, materialized as a scratch table."""
    with stored_steps(texts.sparkSession) as store:
        matches = buckets.search(texts, store)
        # Each bucket reports a window only once, so even the most frequent one causes little skew.
        first_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
        cross_bucket_matches = (
            matches.filter(filled("window"))
            .withColumn("first_holder", first_doc_id)
            .filter(col("doc_id") > col("first_holder"))
            .drop("first_holder")
        )
        return materialize(
            matches.filter(col("window").isNull())
            .unionByName(cross_bucket_matches)
            .groupBy("doc_id")
            .agg(flatten(collect_list("spans")).alias("spans"))
            .mapInArrow(merge_spans, f"doc_id bigint, spans {_SPANS_TYPE}")
        )


def _remove_spans(text: Column, spans: Column, *, whole_characters: bool) -> Column:
    """Return the bytes of `text` outside its `spans`.

    If `spans` is null, the result is null and the text is not sent to the Python worker.
    """

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = (
            (texts[rows], span_lists[rows]) for rows in slice_texts_by_bytes(texts)
        )
        return pa.concat_arrays(
            [remove_spans(*chunk, whole_characters) for chunk in chunks]
        )

    has_spans = spans.isNotNull()
    return when(has_spans, remove_spans_udf(when(has_spans, text).otherwise(""), spans))
