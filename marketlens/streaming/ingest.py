"""Storing the purchase stream without its repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlens.operators.joins import lookup_join
from marketlens.sources.stored import StoredTable
from marketlens.streaming.lookups import run_with_lookup
from marketlens.streaming.runner import deduplicate_stream


def ingest_purchases(
    purchases: DataFrame, players: DataFrame, folder: str
) -> DataFrame:
    """Append deduplicated purchases, adding the segment and payer flag of `registered` players."""
    output_table = StoredTable(purchases.sparkSession, f"{folder}/published")

    def write_batch(batch_df: DataFrame, buyers_df: DataFrame, batch_no: int) -> None:
        enriched_df = lookup_join(
            batch_df, buyers_df.withColumn("registered", lit(True)), ["user_id"]
        )
        output_table.append(enriched_df.fillna({"registered": False}), batch_no)

    lookup_keys_df = purchases.select("user_id")
    run_with_lookup(
        deduplicate_stream(purchases), lookup_keys_df, players, write_batch, folder
    )
    return output_table.read()
