"""Corpus table readers and DataFrame helpers shared by the operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from marketlens.functions.conditions import filled
from marketlens.llm.arrays import MAX_BATCH_BYTES
from marketlens.operators.ranking import top_per_group
from marketlens.session import preferred_settings
from marketlens.sources.scratch import Store, scratch_tables
from marketlens.sources.tables import require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held off-heap by both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MAX_BATCH_BYTES),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read a full corpus table. Raise `SchemaError` if a required or extra column is missing."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    require_columns(df, path, table, [*REQUIRED_COLUMNS[table], *extra_columns])
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows without an id and keep the row with the greatest `order_column` for each id.

    The duplicate check reads only the ids, so full rows are not shuffled if the ids are unique.
    """
    valid_df = df.filter(filled(id_column))
    if valid_df.groupBy(id_column).count().filter(col("count") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(id_column, struct("*").alias("row"))
    order_by = [col("row")[order_column].desc(), col("row").cast("string").desc()]
    return top_per_group(struct_df, [id_column], order_by, 1).select("row.*")


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return a `good` flag per document, ignoring null labels and dropping documents with conflicts."""
    return (
        labels.filter(filled("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(col("worst") == col("best"))
        .select("doc_id", (col("best") == 1).alias("good"))
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Like `scratch_tables`, but delete each step's shuffle files as soon as its table is written.

    An operator's peak disk usage is then that of its largest step rather than the sum of all steps.
    Arrow batches are also kept small, since tasks process their rows in chunks anyway.
    """
    with preferred_settings(spark, _LOW_FOOTPRINT_CONF), scratch_tables() as store:
        yield store
