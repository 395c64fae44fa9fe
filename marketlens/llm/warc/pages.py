"""Archiving web pages as WARC records, with deduplication of large payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    sha2,
    unhex,
    when,
)

from marketlens.llm.tables import deduplicate_by_id, text_or_empty
from marketlens.llm.warc.source import read_warc, write_warc
from marketlens.operators.joins import lookup_join
from marketlens.sources.scratch import scratch_tables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_PREFIX = "sha1:"


def write_page_archive(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    *,
    replace: bool = True,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`), dated `captured_at` or now.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    is written as a response and the rest as revisits of it. Smaller payloads are always responses.
    Null html is treated as empty, and a null URL defaults to the record id. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest html value. Unless `replace`
    is false, the write supersedes all earlier writes in `directory`, so reruns are idempotent.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = col("payload")
    payload_size = length("payload")
    payloads_df = (
        deduplicate_by_id(pages, "page_id", "html")
        .select("page_id", "url", text_or_empty("html").cast("binary").alias("payload"))
        .withColumn(
            "content",
            when(payload_size >= min_revisit_bytes, unhex(sha2(payload, 256))),
        )
    )
    with scratch_tables() as materialize:
        originals_df = materialize(
            payloads_df.filter(payload_size >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        is_revisit = col("original") != col("page_id")
        record_urn, original_urn = (
            _record_urn(col(id_col), capture_time) for id_col in ("page_id", "original")
        )
        http_headers = map_from_arrays(
            lit(["Content-Type", "Content-Length"]),
            array(lit("text/html; charset=utf-8"), payload_size.cast("string")),
        )
        records_df = lookup_join(payloads_df, originals_df, ["content"]).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            format_string("<%s>", record_urn).alias("record_id"),
            lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            coalesce(make_valid_utf8("url"), record_urn).alias("target_uri"),
            concat(lit(_DIGEST_PREFIX), sha1(payload)).alias("payload_digest"),
            when(is_revisit, format_string("<%s>", original_urn)).alias("refers_to"),
            when(is_revisit, _REVISIT_PROFILE).alias("profile"),
            when(is_revisit, "length").alias("truncated"),
            lit("application/http; msgtype=response").alias("content_type"),
            "page_id",
            when(is_revisit, col("original")).alias("refers_to_page_id"),
            lit(200).alias("http_status"),
            http_headers.alias("http_headers"),
            when(is_revisit, None).otherwise(payload).alias("payload"),
        )
        write_warc(records_df, directory, replace=replace)


def read_page_archive(spark: SparkSession, directory: str) -> DataFrame:
    """Read each page's `record_type`, `url` and payload from the output of `write_page_archive`.

    For a response, `payload_bytes` and the SHA-1 `payload_digest` are computed from its `payload`.
    For a revisit, both come from its headers, and `refers_to` is the id of the page with the payload.
    """
    common_schema = "page_id bigint, record_type string, target_uri string"
    record_type = col("record_type")
    revisit_schema = "payload_digest string, refers_to_page_id bigint, http_headers map<string, string>"
    responses_df = read_warc(
        spark, directory, f"{common_schema}, payload binary", record_type == "response"
    )
    revisits_df = read_warc(
        spark, directory, f"{common_schema}, {revisit_schema}", record_type == "revisit"
    )
    enriched_responses_df = responses_df.withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha1("payload"),
        }
    )
    enriched_revisits_df = revisits_df.withColumns(
        {
            "payload_bytes": col("http_headers")["content-length"].cast("bigint"),
            "payload_digest": F.replace("payload_digest", lit(_DIGEST_PREFIX)),
        }
    )
    return enriched_responses_df.unionByName(
        enriched_revisits_df, allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        record_type,
        col("refers_to_page_id").alias("refers_to"),
        col("target_uri").alias("url"),
        "payload",
    )


def _record_urn(page_id: Column, capture_time: datetime) -> Column:
    """Build a name-based UUID URN, so that task retries give a page's record the same id."""
    digest = md5(concat_ws(" ", lit(capture_time.isoformat()), page_id))
    uuid_fields_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_fields_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")
