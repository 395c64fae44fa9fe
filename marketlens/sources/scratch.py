"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from marketlens.session import is_local
from marketlens.sources.files import resolve_hadoop_path

# A function like `materialize` that writes a DataFrame to a scratch table and returns that table.
Store = Callable[..., DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class ObservedTable(NamedTuple):
    """A scratch table and the metrics observed while writing it."""

    table: DataFrame
    figures: dict[str, Any]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    A cluster must have that setting. A session on one machine may do without, and then uses a
    folder in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or a new path so that the job starts without previous state."""
    return output_dir or new_folder_path(spark, "output")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the checkpoint folder, deleted on application exit."""
    folder = new_folder_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    _remove_at_exit(spark, folder)
    return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch table that is kept until `release` or application exit.

    This truncates the lineage and gives the planner accurate size statistics, so a join broadcasts
    the result only if it really is small. Filters on `partition_by` benefit from partition pruning.
    """
    return _write_scratch_table(rows.sparkSession, rows, *partition_by)


def materialize_with_metrics(rows: DataFrame, /, **metrics: Column) -> ObservedTable:
    """Materialize `rows` and collect the aggregate `metrics` during the write.

    Spark double-counts retried tasks in every stage except the final one. These metrics are
    observed in the final stage, so they stay exact when executors are lost.
    """
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    with _in_isolated_session(rows) as isolated_df:
        table = _write_scratch_table(
            rows.sparkSession, isolated_df.observe(observation, *metric_exprs)
        )
    return ObservedTable(table, observation.get)


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            fs, hadoop_path = resolve_hadoop_path(table.sparkSession, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a scoped `materialize` function whose tables are released when the block exits."""
    tables = []

    def materialize_scoped(rows: DataFrame, *partition_by: str) -> DataFrame:
        tables.append(table := materialize(rows, *partition_by))
        return table

    try:
        yield materialize_scoped
    finally:
        release(*tables)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving partitioning and row order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_scratch_table(
    spark: SparkSession, rows: DataFrame, *partition_by: str
) -> DataFrame:
    folder = new_folder_path(spark, "scratch")
    rows.write.parquet(folder, partitionBy=list(partition_by))
    _remove_at_exit(spark, folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


@contextmanager
def _in_isolated_session(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` bound to a new session with the same configuration.

    In Spark 4.1, a session is no longer serializable once it has used an `Observation`. Some MLlib
    models hold a reference to their session, and would then fail at prediction time.
    """
    spark = rows.sparkSession
    view_name = f"observed_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A builder can leave application-level configs in a session, and these cannot be set.
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    # The no-op filter creates a distinct plan, so dropping the view does not uncache `rows`.
    rows.filter(lit(True)).createGlobalTempView(view_name)
    try:
        yield new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
