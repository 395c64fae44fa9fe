"""Load the base tables bucketed and partitioned to avoid the reports' largest shuffles and scans.

Listings and units are co-bucketed by `listing_id`, so they join without a shuffle. Purchases are
bucketed by `txn_id`, which co-locates duplicates; bucketing by user would let one account skew a
bucket without bound. Listings and purchases are also partitioned by year, so reports can prune
partitions and later loads rewrite only the years that have changed. The small lookup tables are
neither bucketed nor partitioned.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketlens.session import run_concurrently
from marketlens.sources.layouts import (
    DEFAULT_LAYOUT,
    ManagedLayoutTable,
    Layout,
    require_replaceable,
)
from marketlens.sources.tables import DATE_COLUMNS, read_table

_BUCKET_KEYS = {
    "listings": "listing_id",
    "units": "listing_id",
    "players": "user_id",
    "purchases": "txn_id",
}
_ROWS_PER_BUCKET = 8_000_000
# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 1 << 16


def load_bucketed_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    buckets: int | None = None,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the tables in `folder` for downstream jobs to read, and return the stored tables.

    If `schema` is given, they are also published to that catalog schema. Each table is replaced
    atomically once fully written, so an interrupted load leaves either its old or its new version.
    Bucketed tables and year partitions whose rows are unchanged are not rewritten.
    """
    for table in tables if schema else ():
        require_replaceable(spark, f"{schema}.{table}")
    existing_layouts = [
        ManagedLayoutTable(spark, f"{folder}/{table}").stored_layout()
        for table in _BUCKET_KEYS
    ]
    layouts = plan_layouts(spark, tables, buckets, existing_layouts)

    def load_table(table: str) -> DataFrame:
        target = ManagedLayoutTable(spark, f"{folder}/{table}", layouts[table])
        target.refresh(tables[table])
        if schema:
            target.publish(f"{schema}.{table}")
        return read_table(spark, folder, table)

    return run_concurrently(spark, load_table, tables)


def plan_layouts(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    buckets: int | None = None,
    earlier: Collection[Layout] = (),
) -> dict[str, Layout]:
    """Choose each table's layout. Tables that share a bucket key get the same bucket count.

    Unless `buckets` is given, the count is sized for the largest of those tables. A key keeps the
    count from its `earlier` layouts until a table outgrows it, so a partial load or a load on
    another cluster stays compatible with the existing files.
    """
    if buckets is not None and buckets < 1:
        raise ValueError("There must be at least one bucket")
    bucketed_tables = [table for table in tables if table in _BUCKET_KEYS]
    row_counts = (
        {}
        if buckets
        else run_concurrently(
            spark, lambda table: tables[table].count(), bucketed_tables
        )
    )

    def choose_layout(table: str) -> Layout:
        key = _BUCKET_KEYS[table]
        max_rows = max(
            (row_counts[other] for other in row_counts if _BUCKET_KEYS[other] == key),
            default=0,
        )
        existing_counts = (layout.buckets for layout in earlier if layout.key == key)
        sufficient_counts = (
            count for count in existing_counts if count * _ROWS_PER_BUCKET >= max_rows
        )
        count = max(
            sufficient_counts,
            default=choose_bucket_count(
                max_rows, spark.sparkContext.defaultParallelism
            ),
        )
        return Layout(key, buckets or count, DATE_COLUMNS.get(table))

    return {
        table: choose_layout(table) if table in bucketed_tables else DEFAULT_LAYOUT
        for table in tables
    }


def choose_bucket_count(num_rows: int, num_cores: int) -> int:
    """Return enough buckets for one task to sort each bucket and for a join to use all cores.

    The count is a power of two, because Spark can still join two loads bucket by bucket if one
    count divides the other.
    """
    min_buckets = max(-(-num_rows // _ROWS_PER_BUCKET), num_cores)
    return min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def compute_yearly_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and non-null values per table and `year`, which is null for undated rows."""

    def compute_table_totals(table: str, df: DataFrame) -> DataFrame:
        year = (
            F.year(DATE_COLUMNS[table])
            if table in DATE_COLUMNS
            else lit(None).cast("int")
        )
        return df.groupBy(lit(table).alias("table_name"), year.alias("year")).agg(
            F.count("*").alias("loaded_rows"),
            sum(map(F.count, df.columns)).alias("filled_values"),
        )

    return reduce(
        DataFrame.union,
        (compute_table_totals(table, df) for table, df in tables.items()),
    )
