"""Validate the raw purchase feed and merge it into the purchase table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, trim

from marketlens.functions.labels import case_when
from marketlens.functions.parsing import parse_amount, parse_moment
from marketlens.operators.joins import screen
from marketlens.operators.ranking import top_per_group
from marketlens.purchases.terms import transactions
from marketlens.sources.scratch import scratch_tables
from marketlens.sources.stored import KeyedTable, save

_STATUS_OK = "ok"
_VALUE_COLUMNS = ["user_id", "item_id", "amount", "purchased_at"]
_VERSION_COLUMNS = ["received_at", "record_id"]
_VERSION_TYPE = "struct<received_at: timestamp_ntz, record_id: bigint>"


def validate_feed(purchase_feed: DataFrame) -> DataFrame:
    """Parse `amount` and `purchased_at`, and add a `status` naming the first validation error.

    The amount is optional, but the timestamp is required.
    """
    error_cases = [
        (col("txn_id").isNull(), "no_txn_id"),
        (col("amount").isNull() & (trim("amount_text") != ""), "bad_amount"),
        (col("purchased_at").isNull(), "bad_time"),
    ]
    return purchase_feed.withColumns(
        {
            "amount": parse_amount(col("amount_text")),
            "purchased_at": parse_moment(col("time_text")),
        }
    ).withColumn("status", case_when(error_cases, _STATUS_OK))


def load_feed(purchase_feed: DataFrame, folder: str) -> DataFrame:
    """Write valid records to `accepted` and invalid ones, with their raw strings, to `quarantine`.

    Both tables are overwritten on each load. Returns all records as stored.
    """
    records = validate_feed(purchase_feed)
    is_valid = col("status") == _STATUS_OK
    accepted = save(
        records.filter(is_valid).drop("amount_text", "time_text"), f"{folder}/accepted"
    )
    quarantined = save(records.filter(~is_valid), f"{folder}/quarantine")
    columns = ["record_id", "txn_id", *_VALUE_COLUMNS, "status"]
    return accepted.select(*columns).unionByName(quarantined.select(*columns))


def merge_feed(
    purchases: DataFrame, purchase_feed: DataFrame, folder: str
) -> DataFrame:
    """Upsert valid feed records into the table in `folder`, which is initialized from `purchases`.

    The most recently received record wins, including across previously merged feeds, because each
    row stores the version of its source record. Returns the stored table, whose `outcome` column
    compares each row with `purchases`.
    """
    target = KeyedTable(purchases.sparkSession, folder, ["txn_id"])
    initial_metadata = {
        "version": lit(None).cast(_VERSION_TYPE),
        "outcome": lit("unchanged"),
    }
    target.replace(transactions(purchases).withColumns(initial_metadata), batch_no=0)

    accepted = validate_feed(purchase_feed).filter(col("status") == _STATUS_OK)
    versioned_records = accepted.select(
        "txn_id", *_VALUE_COLUMNS, struct(*_VERSION_COLUMNS).alias("version")
    )
    with scratch_tables() as save_scratch:
        latest_records = save_scratch(
            top_per_group(versioned_records, ["txn_id"], [desc("version")], 1).drop(
                "place"
            )
        )
        stored_versions = target.read_keys(latest_records).select(
            "txn_id", col("version").alias("known")
        )
        is_newer = col("known").isNull() | (col("version") > col("known"))
        upserts = save_scratch(
            latest_records.join(stored_versions, "txn_id", "left")
            .filter(is_newer)
            .drop("known")
        )
        if not upserts.isEmpty():
            target.upsert(_with_merge_outcome(upserts, purchases))
    return target.read().drop("version")


def _with_merge_outcome(upserts: DataFrame, purchases: DataFrame) -> DataFrame:
    candidate_matches, _ = screen(purchases, upserts, ["txn_id"])
    originals = (
        transactions(candidate_matches)
        .join(upserts, "txn_id", "left_semi")
        .select("txn_id", struct(*_VALUE_COLUMNS).alias("original"))
    )
    outcome_cases = [
        (col("original").isNull(), "inserted"),
        (col("original") != struct(*_VALUE_COLUMNS), "updated"),
    ]
    return upserts.join(originals, "txn_id", "left").select(
        *upserts.columns, case_when(outcome_cases, "unchanged").alias("outcome")
    )
