"""Spend breakdowns: a sales cube over the dashboard dimensions and a month-over-month bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    grouping,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_start
from marketlens.functions.labels import case_when
from marketlens.functions.numbers import MONEY_TOTAL_TYPE
from marketlens.operators.partitions import spread
from marketlens.purchases.terms import (
    get_buyer_transactions,
    is_paid,
    sum_money,
    payer_group,
    transactions,
)


def build_sales_cube(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Build a cube of paid transactions, spend and distinct buyers for registered players.

    `totalled` is a bitmask identifying the 16 grouping sets: 8, 4, 2 and 1 mark rows rolled up over
    months, segments, payer groups and items. Each user has one segment and payer group, so buyer
    counts are additive over those two dimensions. Only the four grouping sets of month and item
    have to be computed per user.
    """
    sum_exprs = [
        F.sum("transactions").alias("transactions"),
        sum_money("spend").alias("spend"),
    ]
    user_sales = (
        transactions(purchases.filter(is_paid() & filled("user_id")))
        .withColumn("month_start", month_start(col("purchased_at")))
        .groupBy("user_id", "month_start", "item_id")
        .agg(count("*").alias("transactions"), sum_money("amount").alias("spend"))
    )
    player_dims = ["segment_id", "payer_group"]
    dimension_bits = {"month_start": 8, "item_id": 1}
    # Size the partitions for the expansion: a task holds each row once per grouping set.
    player_sales = spread(
        user_sales, ["user_id"], purchases.count() * 2 ** len(dimension_bits)
    ).join(players.withColumn("payer_group", payer_group()), "user_id")
    user_subtotals = _aggregate_subtotals(
        player_sales, ["user_id", *player_dims], dimension_bits, sum_exprs
    )
    partial_cube = (
        user_subtotals.withColumnRenamed("totalled", "so_far")
        .groupBy("so_far", "month_start", "item_id", *player_dims)
        .agg(*sum_exprs, count("*").alias("buyers"))
    )
    cube = _aggregate_subtotals(
        partial_cube,
        ["so_far", "month_start", "item_id"],
        {"segment_id": 4, "payer_group": 2},
        [*sum_exprs, F.sum("buyers").alias("buyers")],
    )
    grouping_id = (col("so_far") + col("totalled")).alias("totalled")
    metric_cols = ["transactions", "spend", "buyers"]
    return cube.select(
        grouping_id, "month_start", *player_dims, "item_id", *metric_cols
    )


def build_monthly_spend_bridge(purchases: DataFrame) -> DataFrame:
    """Aggregate users and their current and previous month's spend by month and `movement`.

    A user's movement is `new` in their first month, `returned` after a gap, `grew`, `shrank` or
    `steady` in consecutive months, and `lapsed` in an inactive month that follows an active one.
    The window functions run on monthly aggregates rather than on individual transactions.
    """
    month = col("month_start")
    spend = col("spend")
    user_window = Window.partitionBy("user_id").orderBy(month)
    is_consecutive = add_months(lag(month).over(user_window), 1) == month
    previous_spend = when(is_consecutive, lag(spend).over(user_window))
    next_month = add_months(month, 1)
    movement_cases = [
        (is_consecutive.isNull(), "new"),
        (~is_consecutive, "returned"),
        (spend > previous_spend, "grew"),
        (spend < previous_spend, "shrank"),
    ]
    user_movements = (
        get_buyer_transactions(purchases)
        .groupBy("user_id", month_start(col("purchased_at")).alias("month_start"))
        .agg(sum_money("amount").alias("spend"))
        .select(
            _movement_struct(
                month, case_when(movement_cases, "steady"), previous_spend, spend
            ).alias("buying"),
            when(
                ~lead(month).over(user_window).eqNullSafe(next_month),
                _movement_struct(next_month, lit("lapsed"), spend, lit(0)),
            ).alias("lapsing"),
        )
    )
    last_month = F.max(when(spend > 0, month)).over(Window.partitionBy())
    return (
        user_movements.select(inline(array_compact(array("buying", "lapsing"))))
        .groupBy(month, "movement")
        .agg(
            count("*").alias("users"),
            sum_money("spend_before").alias("spend_before"),
            sum_money(spend).alias("spend"),
        )
        .withColumn(
            "spend_change", (spend - col("spend_before")).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("last_month", last_month)
        .filter(month <= col("last_month"))
        .drop("last_month")
    )


def _aggregate_subtotals(
    df: DataFrame,
    keys: list[str],
    dimension_bits: dict[str, int],
    agg_exprs: list[Column],
) -> DataFrame:
    """Group by `keys` and each subset of two dimensions; `totalled` sums the rolled-up bits."""
    first_dim, second_dim = dimension_bits
    grouping_sets = [
        [*keys, first_dim, second_dim],
        [*keys, first_dim],
        [*keys, second_dim],
        keys,
    ]
    grouping_id = sum(grouping(name) * bit for name, bit in dimension_bits.items())
    return df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping_id.alias("totalled"), *agg_exprs
    )


def _movement_struct(
    month: Column, movement: Column, previous_spend: Column, spend: Column
) -> Column:
    return struct(
        month.alias("month_start"),
        movement.alias("movement"),
        zeroifnull(previous_spend).cast(MONEY_TOTAL_TYPE).alias("spend_before"),
        spend.cast(MONEY_TOTAL_TYPE).alias("spend"),
    )
