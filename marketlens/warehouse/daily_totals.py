"""Incrementally maintained daily totals per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    when,
)

from marketlens.operators.joins import join_null_safe
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import (
    is_free,
    is_paid,
    sum_money,
    paid_amount,
    purchased_on,
    transactions,
)
from marketlens.sources.scratch import scratch_tables
from marketlens.sources.stored import KeyedTable, StoredTable

_KEY_COLUMNS = ["purchased_on", "item_id"]


class DailyItemTotals:
    """Daily item totals stored in `folder`. Purchases can be applied in any order.

    Distinct buyer counts are not additive, so each batch's transactions are also stored in a detail
    table, which doubles as the record of applied transactions. The totals affected by a batch,
    including those of past days, are recomputed from the details of all batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._details = StoredTable(spark, f"{folder}/details")
        self._totals = KeyedTable(spark, f"{folder}/totals", _KEY_COLUMNS, buckets=1)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()

    def apply(self, purchases: DataFrame, num_batches: int = 1) -> None:
        """Apply new transactions in ascending ID order, in `num_batches` batches of similar size."""
        if not self._details.batches():
            self._add_in_batches(purchases, num_batches)
            return
        # The last batch may have been interrupted between writing the details and the totals.
        self._update_totals()
        # The lower bound lets the scan skip stored batches that contain only lower IDs.
        txn_id = col("txn_id")
        applied = self._details.read().filter(
            txn_id >= global_aggregate(purchases, F.min(txn_id))
        )
        with scratch_tables() as store:
            new_purchases = store(purchases.join(applied, "txn_id", "left_anti"))
            if not new_purchases.isEmpty():
                self._add_in_batches(new_purchases, num_batches)

    def _add_in_batches(self, remaining: DataFrame, num_batches: int) -> None:
        for upper_bound in _compute_batch_boundaries(remaining, num_batches):
            self._add(remaining.filter(col("txn_id") <= upper_bound))
            remaining = remaining.filter(col("txn_id") > upper_bound)
        self._add(remaining)

    def _add(self, purchases: DataFrame) -> None:
        with_date = purchases.withColumn("purchased_on", purchased_on()).drop(
            "purchased_at"
        )
        self._details.append(
            transactions(with_date).sortWithinPartitions("purchased_on")
        )
        self._update_totals()

    def _update_totals(self) -> None:
        batch_id = self._details.batches()[-1]
        if batch_id in self._totals.batches():
            return
        batch = self._spark.read.parquet(self._details.folders()[-1])
        day = col("purchased_on")
        # The details are sorted by day, so this lower bound lets the scan skip older row groups.
        recent_details = self._details.read().filter(
            day.isNull() | (day >= global_aggregate(batch, F.min(day)))
        )
        # The number of distinct dates is small enough to broadcast safely.
        affected_days = broadcast(batch.select(day).distinct())
        totals = (
            join_null_safe(recent_details, affected_days, ["purchased_on"], "left_semi")
            .groupBy(*_KEY_COLUMNS)
            .agg(
                count("*").alias("transactions"),
                count_if(is_free()).alias("zero_amounts"),
                sum_money(paid_amount()).alias("spend"),
                count_distinct(when(is_paid(), col("user_id"))).alias("buyers"),
            )
        )
        updates = join_null_safe(
            totals, batch.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_semi"
        )
        self._totals.upsert(updates, batch_id)


def _compute_batch_boundaries(purchases: DataFrame, num_batches: int) -> list[int]:
    """Return the inclusive upper `txn_id` bound of every batch except the last."""
    if num_batches < 2:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return purchases.agg(percentile_approx("txn_id", quantiles, 100)).first()[0] or []
