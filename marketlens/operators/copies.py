"""Exact duplicate counts for nearly unique IDs.

A plain distinct count holds each scan task's entire input in a hash table, where partial aggregation
barely reduces it, and then shuffles one row per ID. This module shuffles IDs as serialized Arrow
batches instead and converts only the duplicates back to rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from marketlens.operators import partitions

# For inputs of up to this many tasks, Python worker startup costs more than batching saves.
_PLAIN_TASKS = 4
# Pre-aggregate a chunk when its largest bucket exceeds this multiple of the mean bucket size.
_MAX_SKEW = 2


def count_duplicate_rows(
    df: DataFrame, key: str, id_col: str, estimated_rows: int
) -> DataFrame:
    """Return the `surplus` per `key`: its row count minus its distinct non-null ID count.

    Keys with no surplus are omitted, and null is treated as a regular key. `estimated_rows` is the
    approximate row count of `df` and is only used to size tasks.
    """
    pairs = df.select(col(key).alias("key"), col(id_col).alias("id"))
    is_small = partitions.estimate_num_tasks(estimated_rows) <= _PLAIN_TASKS
    counts = (
        pairs.groupBy("key", "id").count()
        if is_small
        else _find_duplicate_pairs(pairs, estimated_rows)
    )
    surplus = col("count") - col("id").isNotNull().cast("int")
    by_key = counts.filter(surplus > 0).groupBy(col("key").alias(key))
    return by_key.agg(F.sum(surplus).alias("surplus"))


def _find_duplicate_pairs(pairs: DataFrame, estimated_rows: int) -> DataFrame:
    """Return the `count` of each duplicate or null-ID pair, using hash buckets to co-locate equal pairs."""
    num_buckets = partitions.estimate_num_tasks(estimated_rows)
    chunk_rows = partitions.TASK_ROWS

    def sum_counts(table: pa.Table, *columns: str) -> pa.Table:
        counts = table.group_by(columns, use_threads=False).aggregate(
            [("count", "sum")]
        )
        return counts.select([*columns, "count_sum"]).rename_columns(
            [*columns, "count"]
        )

    def serialize_chunk(chunk: pa.Table) -> pa.RecordBatch:
        chunk = chunk.append_column("count", pa.array(np.ones(len(chunk), np.int64)))
        if np.bincount(
            chunk["bucket"].to_numpy()
        ).max() * num_buckets > _MAX_SKEW * len(chunk):
            chunk = sum_counts(chunk, "bucket", "key", "id")
        chunk = chunk.combine_chunks().sort_by("bucket")
        bucket_ids, offsets = np.unique(chunk["bucket"].to_numpy(), return_index=True)
        records = chunk.drop_columns("bucket")
        payloads = []
        for start, end in zip(offsets, [*offsets[1:], len(chunk)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, records.schema) as writer:
                writer.write_table(records.slice(start, end - start))
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch({"bucket": bucket_ids, "pack": payloads})

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= chunk_rows:
                yield serialize_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield serialize_chunk(pa.Table.from_batches(buffer))

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        tables = [
            pa.ipc.open_stream(payload.as_py()).read_all() for payload in bucket["pack"]
        ]
        counts = sum_counts(pa.concat_tables(tables).combine_chunks(), "key", "id")
        return counts.filter(
            pc.or_(pc.greater(counts["count"], 1), counts["id"].is_null())
        )

    bucketed_df = pairs.withColumn(
        "bucket", pmod(F.hash("key", "id"), lit(num_buckets))
    )
    serialized_df = bucketed_df.mapInArrow(
        serialize_partition, "bucket int, pack binary"
    )
    by_bucket = partitions.spread(serialized_df, ["bucket"], estimated_rows).groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(
        find_bucket_duplicates, pairs.schema.toNullable().add("count", "long")
    )
