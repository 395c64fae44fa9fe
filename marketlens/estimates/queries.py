"""Entry points for approximate statistics. Each job reads its tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.estimates import sampling, sketches
from marketlens.sources.scratch import resolve_job_folder
from marketlens.sources.stored import save
from marketlens.sources.tables import read_table, read_tables


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles by month and overall."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "purchases"))


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st and 99th percentiles of area, ceiling height and unit price per city."""
    return sketches.estimate_city_bounds(
        **read_tables(spark, data_dir, ["listings", "units"])
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches per item and estimate distinct buyers by month, year and overall."""
    monthly_sketches = sketches.build_monthly_reach_sketches(
        read_table(spark, data_dir, "purchases")
    )
    return sketches.estimate_item_reach(
        save(monthly_sketches, resolve_job_folder(spark, output_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for at least 0.1% of purchase rows."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "purchases"))


def player_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible, weighted 10% sample of players, stratified by segment and payer flag."""
    return sampling.stratified_sample(read_table(spark, data_dir, "players"), seed=seed)


def segment_spend_intervals(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Compute each segment's spend per buyer with a 95% confidence interval."""
    tables = read_tables(spark, data_dir, ["players", "purchases", "segments"])
    return sampling.bootstrap_spend_intervals(**tables, seed=seed)
