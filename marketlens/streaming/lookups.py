"""Stream-static lookups whose cost scales with the micro-batch size.

Spark's stream-static join scans the static table for every batch. Here the table is instead loaded
into the state store once, through a changelog folder. Each batch sends its keys to a stateful
aggregation, where Spark fetches them as point lookups, and receives the matching rows alongside
its own.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, zeroifnull

from marketlens.functions.conditions import filled
from marketlens.sources.files import exists, read_text, write_text
from marketlens.sources.fingerprints import fingerprint
from marketlens.sources.scratch import scratch_tables
from marketlens.streaming.runner import run_stream, read_parquet_stream


def run_with_lookup(
    stream: DataFrame,
    lookup_keys: DataFrame,
    lookup_table: DataFrame,
    publish: Callable[[DataFrame, DataFrame, int], None],
    folder: str,
) -> None:
    """Run like `run_stream`, also passing each batch's matching `lookup_table` rows to `publish`.

    `lookup_keys` is a stateless stream from the same source as `stream`, with the key as its only
    column. Keys in `lookup_table` must be unique. If the table has changed since the last run,
    later batches see its new rows, and only the delta is loaded into the state store.
    """
    [key], changelog_path = lookup_keys.columns, f"{folder}/entries"
    aligned = lookup_table.withColumn(
        key, col(key).cast(lookup_keys.schema[key].dataType)
    )
    rows = aligned.select(key, struct("*").alias("row"))
    schema = rows.withColumn("version", lit(0)).schema.toNullable().toDDL()
    _append_lookup_changes(rows, fingerprint(lookup_table), changelog_path, schema)
    requests = lookup_keys.filter(filled(key)).withColumn("is_asked", lit(True))
    matches = (
        read_parquet_stream(
            lookup_table.sparkSession, changelog_path, schema, recursiveFileLookup=True
        )
        .unionByName(requests, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            max_by("row", "version").alias("found"),
            bool_or("is_asked").alias("is_asked"),
        )
        .filter(col("is_asked") & filled("found"))
        .select("found")
    )

    def split_and_publish(combined: DataFrame, batch_id: int) -> None:
        batch, matched = (
            combined.filter(filled(name)).select(f"{name}.*")
            for name in combined.columns
        )
        publish(batch, matched, batch_id)

    stream_rows = stream.select(struct("*").alias("own"))
    run_stream(
        stream_rows.unionByName(matches, allowMissingColumns=True),
        split_and_publish,
        folder,
    )


def _append_lookup_changes(
    rows: DataFrame, table_fingerprint: str | None, changelog_path: str, schema: str
) -> None:
    """Append a changelog entry for each new or changed `row`, and a null one for each deleted key.

    No data is read if `table_fingerprint` matches that of the last table loaded. Otherwise `rows`
    is diffed against the current changelog, which also recovers from an interrupted write.
    """
    spark = rows.sparkSession
    key = rows.columns[0]
    version = col("version")
    marker_path = f"{changelog_path}/_fingerprint"
    if (
        exists(spark, marker_path)
        and read_text(spark, marker_path) == table_fingerprint
    ):
        return
    write_text(spark, marker_path)
    changelog = spark.read.schema(schema).parquet(
        changelog_path, recursiveFileLookup=True
    )
    latest = changelog.groupBy(key).agg(
        max_by("row", version).alias("entered"), F.max(version).alias("version")
    )
    changes = (
        rows.join(latest, key, "full")
        .filter(~col("row").eqNullSafe(col("entered")))
        .select(key, "row", zeroifnull(version + 1).alias("version"))
    )
    with scratch_tables() as store:
        if not (changes := store(changes)).isEmpty():
            # Use a new subfolder: reusing one would also commit files left by a killed write.
            changes.write.parquet(f"{changelog_path}/{uuid.uuid4().hex}")
    write_text(spark, marker_path, table_fingerprint or "")
