"""Purchase log aggregations that the game study reports are built on.

A standalone report uses a plain `PurchaseLog`, and Spark computes only the metrics it needs. A
study uses a `SharedPurchaseLog`, which computes each aggregation once for all its reports.
Successive requests use a `CachedPurchaseLog`, which caches the per-user totals between them.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from marketlens.functions.dates import mean_gap_days
from marketlens.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, share
from marketlens.operators import distributions as dist
from marketlens.operators.copies import count_duplicate_rows
from marketlens.purchases.terms import is_free, is_paid, sum_money, paid_amount
from marketlens.session import run_concurrently
from marketlens.sources.files import ChangedSourceError
from marketlens.sources.scratch import ObservedTable, materialize_with_metrics
from marketlens.sources.steps import SharedSteps

_COUNT_METRICS = ("purchases", "zero", "missing")
# Metrics that are observed on both aggregations of a log and must match.
_CONTROL_METRICS = ("purchases", "spend")


class PurchaseLog:
    """Aggregations over the purchase `rows`, recomputed on every call."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    @staticmethod
    def of(purchases: "Purchases") -> "PurchaseLog":
        """Wrap a DataFrame in a `PurchaseLog`, or return an existing log unchanged."""
        return (
            purchases if isinstance(purchases, PurchaseLog) else PurchaseLog(purchases)
        )

    def tallies(self) -> DataFrame:
        """Return one row counting all `purchases` and those with a `zero` or `missing` amount."""
        counts = count("*"), count_if(is_free()), count_if(col("amount").isNull())
        return self.rows.agg(*counts).toDF(*_COUNT_METRICS)

    def users(self) -> DataFrame:
        """Aggregate all `purchases`, their frequency, paid `transactions` and `spend` per user."""
        return self.rows.groupBy("user_id").agg(
            count("*").alias("purchases"),
            *frequency_aggregates(),
            count_distinct(when(is_paid(), col("txn_id"))).alias("transactions"),
            sum_money(paid_amount()).alias("spend"),
        )

    def totals(self) -> DataFrame:
        """Return `users` without `transactions`, which avoids shuffling individual purchases."""
        return self.users().drop("transactions")

    def spenders(self) -> DataFrame:
        """Return the paid `purchases` count and `spend` of each user with a paid purchase."""
        paid_count = col("positive_purchases")
        return (
            self.totals()
            .filter(paid_count > 0)
            .select("user_id", paid_count.alias("purchases"), "spend")
        )

    def buyers(self) -> DataFrame:
        """Return `spenders` with their `transactions`. Triggers a count to size the partitions."""
        duplicate_counts = count_duplicate_rows(
            self.rows.filter(is_paid()), "user_id", "txn_id", self.rows.count()
        )
        by_user = (
            self.spenders()
            .unionByName(duplicate_counts, allowMissingColumns=True)
            .groupBy("user_id")
        )
        return by_user.agg(
            F.sum("purchases").alias("purchases"),
            (F.sum("purchases") - zeroifnull(F.sum("surplus"))).alias("transactions"),
            sum_money("spend").alias("spend"),
        )

    def amounts(self) -> ObservedTable:
        """Materialize the value counts of `amount`, observing count metrics, `mean` and `spend`."""
        value = col("value")
        purchases = col("purchases")
        value_counts = (
            self.rows.groupBy(col("amount").alias("value"))
            .agg(count("amount").alias("occurrences"), count("*").alias("purchases"))
            .withColumn("measure", lit("amount"))
        )
        count_conditions = zip(_COUNT_METRICS, [lit(True), value == 0, value.isNull()])
        return materialize_with_metrics(
            value_counts,
            **{
                name: zeroifnull(F.sum(when(condition, purchases)))
                for name, condition in count_conditions
            },
            mean=share(
                dist.value_sum("amount", MONEY_TYPE), dist.measured("amount")
            ).cast(MONEY_TOTAL_TYPE),
            spend=sum_money(greatest(value, lit(Decimal(0))) * purchases),
        )


class SharedPurchaseLog(PurchaseLog):
    """A log that is aggregated once by amount and once by user, then reused by every report.

    The count metrics are observed during the first scan, so they need no scan of their own. If the
    two scans see different purchases, as can happen with a view of a live database, the reports
    would be inconsistent, so `ChangedSourceError` is raised.
    """

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(rows)
        base_log = PurchaseLog(rows)

        def materialize_users() -> ObservedTable:
            metrics = {
                "purchases": zeroifnull(F.sum("purchases")),
                "spend": sum_money("spend"),
            }
            return materialize_with_metrics(base_log.users(), **metrics)

        summaries = run_concurrently(
            rows.sparkSession, lambda job: job(), [base_log.amounts, materialize_users]
        )
        self._amounts, self._users = summaries.values()
        for name in _CONTROL_METRICS:
            by_amount, by_user = (
                summary.figures[name] for summary in summaries.values()
            )
            if by_amount != by_user:
                raise ChangedSourceError(
                    f"Two passes over the log found {name} {by_amount} and {by_user}"
                )

    def tallies(self) -> DataFrame:
        """Return the observed count metrics as a single row."""
        counts = (
            lit(self._amounts.figures[name]).cast("bigint") for name in _COUNT_METRICS
        )
        return (
            self.rows.sparkSession.range(1, numPartitions=1)
            .select(*counts)
            .toDF(*_COUNT_METRICS)
        )

    def users(self) -> DataFrame:
        """Return the materialized per-user summary."""
        return self._users.table

    def buyers(self) -> DataFrame:
        """Return the buyers from the materialized per-user summary."""
        paid_count = col("positive_purchases")
        columns = "user_id", paid_count.alias("purchases"), "transactions", "spend"
        return self.users().filter(paid_count > 0).select(*columns)

    def amounts(self) -> ObservedTable:
        """Return the materialized value counts of `amount`."""
        return self._amounts


class CachedPurchaseLog(PurchaseLog):
    """A log over a full purchases table, whose per-user totals are cached in `steps`."""

    def __init__(self, rows: DataFrame, steps: SharedSteps) -> None:
        super().__init__(rows)
        self._steps = steps

    def totals(self) -> DataFrame:
        """Return the per-user totals cached for the log's current source files."""
        return self._steps.share(super().totals(), self.rows)


Purchases = DataFrame | PurchaseLog


def frequency_aggregates() -> list[Column]:
    """Return aggregate expressions for `positive_purchases` and mean `gap_days` over all rows."""
    first_day = F.min("purchased_at").cast("date")
    last_day = F.max("purchased_at").cast("date")
    return [
        count_if(is_paid()).alias("positive_purchases"),
        mean_gap_days(first_day, last_day, count("purchased_at")).alias("gap_days"),
    ]
