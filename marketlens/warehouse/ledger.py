"""Export the purchase log as a ledger with sequential line numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_first

from marketlens.operators.ranking import sort_and_number
from marketlens.purchases.terms import purchased_on, transactions
from marketlens.sources.files import exists, write_text
from marketlens.sources.fingerprints import fingerprint
from marketlens.sources.stored import StoredTable


def build_ledger(purchases: DataFrame) -> DataFrame:
    """Deduplicate transactions, then sort and number them by date, descending amount and id.

    Nulls sort as the largest value: null dates come last, and null amounts first within their day.
    """
    ledger_lines = transactions(purchases).select(
        "txn_id", purchased_on().alias("purchased_on"), "user_id", "item_id", "amount"
    )
    sort_order = [
        asc_nulls_last("purchased_on"),
        desc_nulls_first("amount"),
        asc("txn_id"),
    ]
    return sort_and_number(ledger_lines, sort_order, "line_no")


def export_ledger(purchases: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ledger in `folder` unless the input fingerprint is unchanged, and return it."""
    spark = purchases.sparkSession
    input_fingerprint = fingerprint(purchases)
    table = StoredTable(spark, folder)
    marker_file = f"_made_from_{input_fingerprint}"
    if not any(
        exists(spark, f"{table_dir}/{marker_file}") for table_dir in table.folders()
    ):
        table.replace(build_ledger(purchases))
        if input_fingerprint:
            write_text(spark, f"{table.folders()[-1]}/{marker_file}")
    return table.read()
