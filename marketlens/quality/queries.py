"""Entry points for the data quality checks. Each reads its tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.quality.audits import MEASURES, audit_foreign_keys, profile_measures
from marketlens.quality.cheating import classify_cheating
from marketlens.sources.tables import BASE_TABLES, read_table, read_tables


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and unused keys for every foreign key in the source tables."""
    return audit_foreign_keys(read_tables(spark, data_dir, BASE_TABLES))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, zero, negative and extreme values of every numeric input column."""
    return profile_measures(read_tables(spark, data_dir, MEASURES))


def held_account_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account held for review by suspected type of cheating, with evidence counts."""
    return classify_cheating(
        read_table(spark, data_dir, "purchases", stored_as="held_purchases")
    )
