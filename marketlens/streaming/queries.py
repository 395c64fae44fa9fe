"""Entry points for the streaming jobs.

Each job streams its source table from `data_dir` and stores its checkpoint and published table in
`output_dir`. Rerun it with the same `output_dir` to resume. Without `output_dir`, it starts from
scratch in a new folder under `spark.checkpoint.dir`. Set `allow_expiry` if source files may be
permanently deleted after they have been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.scratch import resolve_job_folder
from marketlens.sources.tables import read_table, read_tables
from marketlens.streaming import ingest, listings, totals, users
from marketlens.streaming.runner import read_table_stream


def stream_purchase_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Ingest deduplicated transactions, enriched with the player's segment and payer flag."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return ingest.ingest_purchases(
        purchases, read_table(spark, data_dir, "players"), folder
    )


def stream_daily_amounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Maintain daily statistics of purchase amounts."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return totals.aggregate_daily_amounts(purchases, folder)


def stream_zero_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Monitor the share of zero-amount purchases over a 24-hour sliding window and flag spikes."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return totals.detect_zero_amount_alerts(purchases, folder)


def stream_item_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Maintain a ranking of items by sales, with exact distinct buyer counts."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return totals.item_popularity(
        purchases, read_table(spark, data_dir, "shop_items"), folder
    )


def stream_segment_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Maintain monthly transaction counts and spend by segment and payer group."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return totals.aggregate_segment_spend(
        purchases, read_table(spark, data_dir, "players"), folder
    )


def stream_buyer_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Track each user's mean days between purchases and when they became a regular buyer."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return users.compute_buyer_gaps(purchases, folder)


def stream_purchase_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Sessionize purchases, merging sessions when a late purchase bridges the gap between them."""
    folder = resolve_job_folder(spark, output_dir)
    purchases = read_table_stream(spark, data_dir, "purchases", folder, allow_expiry)
    return users.sessionize_purchases(purchases, folder)


def stream_listing_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_expiry: bool = False,
) -> DataFrame:
    """Maintain open and closed listing counts and the mean asking price per city."""
    folder = resolve_job_folder(spark, output_dir)
    updates = read_table_stream(
        spark, data_dir, "listing_updates", folder, allow_expiry
    )
    tables = read_tables(spark, data_dir, ["listings", "units"])
    return listings.stream_city_listing_stats(updates, **tables, folder=folder)
