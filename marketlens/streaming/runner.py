"""Read source tables as streams and run checkpointed, resumable streaming queries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from marketlens.session import (
    AQE_ENABLED_KEY,
    is_aqe_enabled,
    get_local_settings,
    preferred_settings,
)
from marketlens.sources.files import ChangedSourceError, exists, list_file_versions
from marketlens.sources.stored import StoredTable
from marketlens.sources.tables import (
    COLUMNS,
    SchemaError,
    declared_schema,
    is_catalog_source,
    read_table,
    table_path,
)

_MAX_FILES_PER_BATCH = 2000
_MAX_PART_ROWS = 100_000
# By default, Spark ignores files more than a week older than the newest file it has processed.
_UNLIMITED_FILE_AGE = "100000d"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State grows without bound when there is no watermark, so keep it on disk, off the executor heap.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    allow_expiry: bool = False,
    batches: int = 3,
) -> DataFrame:
    """Read a source table as a stream with its declared schema, in about `batches` micro-batches.

    Files are read in place, and later runs pick up files added to the table's folder. If the first
    run finds fewer files than `batches`, it splits them into smaller files under `folder`.

    Raises `ChangedSourceError` if a previously streamed file has been modified. A missing file
    raises it too, because its rows may reappear under another file name; set `allow_expiry` to
    assert that they will not.
    """
    if is_catalog_source(data_dir) or not exists(spark, table_path(data_dir, table)):
        raise SchemaError(
            f"A stream needs {table}.parquet in a folder, which {data_dir} lacks"
        )
    source_df = read_table(spark, data_dir, table)
    file_path = col("_metadata.file_path")
    num_source_files = len(source_df.inputFiles())
    manifest, staging = (
        StoredTable(spark, f"{folder}/{name}") for name in ("taken", "input")
    )
    if num_source_files < batches and not manifest.batches():
        rows_per_file = min(math.ceil(source_df.count() / batches), _MAX_PART_ROWS)
        StoredTable(spark, f"{folder}/input", rows_per_file).replace(
            source_df.withColumn("origin", file_path)
        )
    _track_source_files(spark, table_path(data_dir, table), manifest, allow_expiry)

    def read_stream(path: str, num_files: int) -> DataFrame:
        files_per_batch = min(math.ceil(num_files / batches), _MAX_FILES_PER_BATCH)
        return read_parquet_stream(
            spark, path, declared_schema(table), maxFilesPerTrigger=files_per_batch
        )

    # File streams accept only folders and globs; this glob matches either a folder or a file.
    source_stream = read_stream(table_path(data_dir, f"{{{table}}}"), num_source_files)
    if not staging.batches():
        return source_stream
    staged_df, [staged_path] = staging.read(), staging.folders()
    split_files = [
        row.origin for row in staged_df.select("origin").distinct().collect()
    ]
    unstaged_stream = source_stream.filter(~file_path.isin(split_files)).select(
        *COLUMNS[table]
    )
    return read_stream(staged_path, len(staged_df.inputFiles())).union(unstaged_stream)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, regardless of file age."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge=_UNLIMITED_FILE_AGE, **options).parquet(path)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running `aggregates` per key, with `is_new` marking keys first seen in this batch.

    Requires update output mode. Unlike streaming `dropDuplicates`, this partially aggregates each
    key before the shuffle, so no single task receives all the rows of a hot key.
    """
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    timestamped = stream.withColumn("_seen_at", current_timestamp())
    is_new = F.min("_seen_at") == F.max("_seen_at")
    return timestamped.groupBy(*keys).agg(*aggregates, is_new.alias("is_new"))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode."""
    return (
        aggregate_with_new_flag(stream, stream.columns).filter("is_new").drop("is_new")
    )


def run_stream(
    stream: DataFrame,
    publish: Callable[[DataFrame, int], None],
    folder: str,
    *,
    feeds_back: bool = False,
) -> None:
    """Call `publish` with each micro-batch's updated rows and ID until the input is exhausted.

    Progress and state are checkpointed in `folder`. On restart, Spark replays the unfinished batch
    with the same ID, so `publish` must pass that ID to the stored tables it writes. A run processes
    the files available when it starts. Set `feeds_back` if `publish` writes to one of the stream's
    sources: every batch then checks for new files, and the run ends when there are none.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # State is committed by fully evaluating the batch. Do so exactly once, whatever `publish` does.
        batch.persist().count()
        # A stateful query disables AQE for its session, although only its own plan requires that.
        batch_session = batch.sparkSession
        was_aqe_enabled = is_aqe_enabled(batch_session)
        batch_session.conf.set(AQE_ENABLED_KEY, is_aqe_enabled(spark))
        try:
            publish(batch, batch_id)
        finally:
            batch_session.conf.set(AQE_ENABLED_KEY, was_aqe_enabled)
            batch.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if not feeds_back:
        writer = writer.trigger(availableNow=True)
    # The query copies the session configuration when it starts.
    with preferred_settings(spark, _ROCKSDB_STATE_CONF | get_local_settings(spark)):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        if feeds_back:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _track_source_files(
    spark: SparkSession, source_path: str, manifest: StoredTable, allow_expiry: bool
) -> None:
    """Record each new source file's size and modification time in `manifest`.

    Raise if a tracked file has changed, or if it is missing and `allow_expiry` is not set.
    """
    current_files = list_file_versions(spark, source_path)
    if not manifest.batches():
        manifest.append(current_files)
        return
    untracked_files = current_files.subtract(manifest.read())
    if changed := untracked_files.join(manifest.read(), "path", "left_semi").first():
        raise ChangedSourceError(
            f"{changed.path} has changed since it was streamed. Deliver new rows as new files, "
            "or start afresh with another output folder."
        )
    if not allow_expiry and (
        missing := manifest.read().subtract(current_files).first()
    ):
        raise ChangedSourceError(
            f"{missing.path} has vanished since it was streamed. If its rows were moved to other "
            "files, start afresh with another output folder. If they are gone, allow expiry."
        )
    if not untracked_files.isEmpty():
        manifest.append(untracked_files)
