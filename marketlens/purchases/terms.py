"""Business definitions for the game economy, shared by all jobs.

A *payer* has bought game currency with real money; a *buyer* has spent game currency on an item.
The purchase log contains duplicate rows. A *purchase* is a raw row of the log, and a *transaction*
is a purchase deduplicated by `txn_id`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from marketlens.functions.conditions import filled
from marketlens.functions.labels import recode
from marketlens.functions.numbers import MONEY_TOTAL_TYPE, share
from marketlens.operators.ordering import OrderedGroups, build_ordered_groups
from marketlens.operators.partitions import repartition_by_id

# Minimum number of paid purchases for a buyer to count as regular.
MIN_REGULAR_PURCHASES = 25

# Maximum inactivity gap within one shopping session.
SESSION_GAP = timedelta(minutes=30)


def is_payer() -> Column:
    """Return whether a player is a payer, or null if unknown."""
    return col("payer") == 1


def payer_group() -> Column:
    """Label a player as `paying` or `non_paying`. An unknown flag maps to `non_paying`."""
    return recode(col("payer"), {1: "paying"}, "non_paying")


def is_paid() -> Column:
    """Return whether a purchase has a positive amount."""
    return col("amount") > 0


def is_free() -> Column:
    """Return whether a purchase has a zero amount."""
    return col("amount") == 0


def is_sale() -> Column:
    """Return whether a purchase counts towards item popularity: its amount is positive or null."""
    return is_paid() | col("amount").isNull()


def is_buyer_purchase() -> Column:
    """Return whether a purchase is paid and has a non-null user and timestamp."""
    return is_paid() & filled("user_id", "purchased_at")


def purchased_on() -> Column:
    """Return the calendar date of a purchase."""
    return col("purchased_at").cast("date")


def paid_amount() -> Column:
    """Return a purchase's contribution to spend: its amount if positive, otherwise 0."""
    return when(is_paid(), col("amount")).otherwise(0)


def sum_money(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of amounts or subtotals."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def mean_amount() -> Column:
    """Aggregate the unrounded mean amount. Spark's decimal `avg` keeps only 6 decimal places."""
    return share(F.sum("amount"), count("amount"))


def transactions(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases by `txn_id`. Triggers a count to size the partitions."""
    return repartition_by_id(purchases, "txn_id").dropDuplicates(["txn_id"])


def get_buyer_transactions(purchases: DataFrame) -> DataFrame:
    """Return the deduplicated paid transactions that have a user and a timestamp."""
    return transactions(purchases.filter(is_buyer_purchase()))


def user_timelines(purchases: DataFrame, *, distinct: bool = False) -> OrderedGroups:
    """Order each user's purchases by timestamp, then `txn_id`. Deduplicate if `distinct` is set."""
    return build_ordered_groups(
        purchases, ["user_id"], ["purchased_at", "txn_id"], distinct=distinct
    )


def aggregate_user_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate `purchases`, `spend` and the `first_on` and `last_on` dates per user."""
    return purchases.groupBy("user_id").agg(
        count("*").alias("purchases"),
        sum_money(paid_amount()).alias("spend"),
        F.min("purchased_at").cast("date").alias("first_on"),
        F.max("purchased_at").cast("date").alias("last_on"),
    )
