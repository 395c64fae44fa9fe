"""Running totals, lags and run IDs over ordered groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    flatten,
    get,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from marketlens.operators.ordering import OrderedGroups

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Predicate on the previous and current values that is true when a new run starts.
RunBreak = Callable[[Column, Column], Column]


def with_running_total(
    groups: OrderedGroups, weight: Column, running_col: str, total_col: str
) -> DataFrame:
    """Add the running sum of `weight`, including the current row, and its group total."""
    within_slice = groups.within()
    across_slices = groups.across()
    weight = zeroifnull(weight)
    local_sums = {
        running_col: F.sum(weight).over(within_slice.rowsBetween(*_RUNNING_FRAME)),
        total_col: F.sum(weight).over(within_slice.rowsBetween(*_UNBOUNDED_FRAME)),
    }
    return groups.carry(
        groups.gathered.withColumns(local_sums),
        groups.summarise(groups.rows, F.sum(weight).alias("_weight")),
        F.sum("_weight")
        .over(across_slices.rowsBetween(*_PRECEDING_FRAME))
        .alias("_earlier"),
        F.sum("_weight")
        .over(across_slices.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("_all"),
    ).select(
        *groups.columns,
        (col(running_col) + zeroifnull("_earlier")).alias(running_col),
        coalesce("_all", total_col).alias(total_col),
    )


def with_lag(groups: OrderedGroups, value: str, name: str) -> DataFrame:
    """Add the previous row's `value` as column `name`, null for the first row of each group."""
    within_slice = groups.within()
    local_df = groups.gathered.withColumns(
        {name: lag(value).over(within_slice), "_row": row_number().over(within_slice)}
    )
    last_value = max_by(value, struct(*groups.order))
    return groups.carry(
        local_df,
        groups.summarise(groups.rows, last_value.alias("_last")),
        lag("_last").over(groups.across()).alias("_carried"),
    ).select(
        *groups.columns,
        when(col("_row") == 1, col("_carried")).otherwise(col(name)).alias(name),
    )


def with_lags(groups: OrderedGroups, value: str, names: Sequence[str]) -> DataFrame:
    """Like `with_lag`, but add several lags in one pass, with `names` ordered from lag 1."""
    within_slice = groups.within()
    across_slices = groups.across()
    row_num = col("_row")
    offsets = {name: offset for offset, name in enumerate(names, 1)}
    lags = {
        name: lag(value, offset).over(within_slice) for name, offset in offsets.items()
    }
    local_df = groups.gathered.withColumns(
        {**lags, "_row": row_number().over(within_slice)}
    )
    tail = F.slice(array(value, *names), 1, least(row_num, lit(len(names))))
    # A slice may contain only one row, so a lag of N rows can reach back N slices.
    tails = array(
        *(lag("_tail", offset).over(across_slices) for offset in offsets.values())
    )
    return groups.carry(
        local_df,
        groups.summarise(local_df, max_by(tail, row_num).alias("_tail")),
        flatten(array_compact(tails)).alias("_carried"),
    ).select(
        *groups.columns,
        *(
            when(row_num <= offset, get("_carried", offset - row_num))
            .otherwise(col(name))
            .alias(name)
            for name, offset in offsets.items()
        ),
    )


def with_run_ids(
    groups: OrderedGroups,
    value: str,
    breaks: RunBreak,
    name: str,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add column `name`, numbering each group's runs of consecutive rows from 1.

    A run starts at the group's first row and wherever `breaks` is true for two adjacent
    values. Each entry in `totals` adds a running sum of a non-null weight that resets at the
    start of every run.
    """
    totals = totals or {}
    within_slice = groups.within()
    is_run_start = (col("_row") == 1) | breaks(col("_previous"), col(value))
    run_window = groups.within("_run").rowsBetween(*_RUNNING_FRAME)
    local_df = (
        groups.gathered.withColumns(
            {
                "_row": row_number().over(within_slice),
                "_previous": lag(value).over(within_slice),
            }
        )
        .withColumn(
            "_run",
            count_if(is_run_start).over(within_slice.rowsBetween(*_RUNNING_FRAME)),
        )
        .select(
            "*",
            *(
                F.sum(weight).over(run_window).alias(total)
                for total, weight in totals.items()
            ),
        )
    )
    carried_totals = {
        total: when(col("_continues"), lag(total).over(groups.across()))
        for total in totals
    }
    merged_df = groups.carry(
        local_df,
        _summarise_runs(groups, local_df, value, breaks, list(totals)),
        col("_earlier_runs"),
        *(
            amount.alias(f"_inherited_{total}")
            for total, amount in carried_totals.items()
        ),
    )
    for total in totals:
        carryover = when(col("_run") == 1, col(f"_inherited_{total}"))
        merged_df = merged_df.withColumn(total, col(total) + zeroifnull(carryover))
    run_id = col("_run") + zeroifnull("_earlier_runs")
    return merged_df.select(*groups.columns, run_id.alias(name), *totals)


def _summarise_runs(
    groups: OrderedGroups,
    local_df: DataFrame,
    value: str,
    breaks: RunBreak,
    totals: Sequence[str],
) -> DataFrame:
    """Return each slice's run continuation flag, run ID offset and closing totals.

    The closing totals cover the slice's last run from its start, which may be in an earlier slice.
    """
    across_slices = groups.across()
    is_break = breaks(lag("_last").over(across_slices), col("_first"))
    continues_run = (row_number().over(across_slices) > 1) & ~coalesce(
        is_break, lit(False)
    )
    new_run_count = col("_runs") - col("_continues").cast("int")
    run_window = groups.across("_last_run").rowsBetween(*_RUNNING_FRAME)
    return (
        groups.summarise(
            local_df,
            min_by(value, "_row").alias("_first"),
            max_by(value, "_row").alias("_last"),
            F.max("_run").alias("_runs"),
            *(max_by(total, "_row").alias(total) for total in totals),
        )
        .withColumn("_continues", continues_run)
        .withColumn(
            "_last_run",
            F.sum(new_run_count).over(across_slices.rowsBetween(*_RUNNING_FRAME)),
        )
        .withColumns(
            {
                "_earlier_runs": col("_last_run") - col("_runs"),
                **{total: F.sum(total).over(run_window) for total in totals},
            }
        )
    )
