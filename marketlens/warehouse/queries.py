"""Entry points for the jobs that write tables.

Each job reads from `data_dir`, writes its tables to `output_dir` and returns rows as stored.
Without `output_dir`, a job starts from scratch in a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.quality.controls import profile_columns
from marketlens.sources.scratch import resolve_job_folder
from marketlens.sources.stored import save
from marketlens.sources.tables import BASE_TABLES, read_table, read_tables
from marketlens.warehouse.arranged_load import (
    load_bucketed_tables,
    compute_yearly_control_totals,
)
from marketlens.warehouse.daily_totals import DailyItemTotals
from marketlens.warehouse.dump_load import load_dumps
from marketlens.warehouse.ledger import export_ledger
from marketlens.warehouse.listing_changes import (
    merge_changes,
    compute_month_end_listing_stats,
    build_version_history,
)
from marketlens.warehouse.purchase_feed import load_feed, merge_feed


def csv_dump_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load `<table>.csv` dumps of the eight base tables losslessly; return control totals."""
    return profile_columns(
        load_dumps(spark, data_dir, resolve_job_folder(spark, output_dir))
    )


def arranged_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
    output_schema: str | None = None,
) -> DataFrame:
    """Write the base tables for downstream jobs and return control totals.

    The output is bucketed, sorted and partitioned by year.
    """
    tables = read_tables(spark, data_dir, BASE_TABLES)
    folder = resolve_job_folder(spark, output_dir)
    return compute_yearly_control_totals(
        load_bucketed_tables(spark, tables, folder, buckets, output_schema)
    )


def purchase_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the raw purchase feed, store valid records and quarantine the rest."""
    return load_feed(
        read_table(spark, data_dir, "purchase_feed"),
        resolve_job_folder(spark, output_dir),
    )


def purchase_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected purchases from the raw feed into a stored purchase table."""
    tables = read_tables(spark, data_dir, ["purchases", "purchase_feed"])
    return merge_feed(**tables, folder=resolve_job_folder(spark, output_dir))


def listing_updates_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the inserts, updates and deletes of the change feed to a stored listing table."""
    tables = read_tables(spark, data_dir, ["listings", "listing_updates"])
    return merge_changes(**tables, folder=resolve_job_folder(spark, output_dir))


def listing_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every listing with its validity period (SCD Type 2)."""
    history = build_version_history(
        **read_tables(spark, data_dir, ["listings", "listing_updates"])
    )
    return save(history, resolve_job_folder(spark, output_dir))


def month_end_open_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history and use it to report open listings as of each month end."""
    return compute_month_end_listing_stats(
        listing_version_history(spark, data_dir, output_dir)
    )


def daily_item_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Refresh the stored daily totals per item, correcting days with late-arriving rows."""
    totals = DailyItemTotals(spark, resolve_job_folder(spark, output_dir))
    totals.apply(read_table(spark, data_dir, "purchases"), batches)
    return totals.read()


def purchase_ledger_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the purchase log as a numbered ledger whose file names sort in line number order."""
    return export_ledger(
        read_table(spark, data_dir, "purchases"), resolve_job_folder(spark, output_dir)
    )
