"""Iterative outlier removal (sigma clipping) without rescanning all values on each iteration.

The retained values of a group always form an interval. Values are stored in sorted runs of bounded
length, each with its count, mean and sum of squared deviations, so a task only needs the raw values
of the two runs at the interval's boundaries.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    row_number,
    struct,
    var_pop,
)

from marketlens.operators.ordering import build_ordered_groups
from marketlens.sources.scratch import materialize, scratch_tables

# Maximum number of values per run, which limits a stored row to 8 MB.
MAX_RUN_VALUES = 1 << 20

_STATS_SCHEMA = (
    "initial bigint, kept bigint, rounds int, low double, high double, mean double"
)
_STATE_COLUMNS = ["floor", "ceiling", "initial", "rounds"]


def sigma_clip(rows: DataFrame, key: str, value: str, num_stddevs: float) -> DataFrame:
    """Per non-null key, remove values more than `num_stddevs` from the mean until convergence.

    Returns the key, the `initial` and `kept` counts, the number of `rounds` that removed values,
    and the `low`, `high` and `mean` of the retained values. A task runs as many rounds as its two
    boundary runs allow, so a group that is small or has few outliers converges in one pass.
    """
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {_STATS_SCHEMA}, floor double, ceiling double"
    with scratch_tables() as store:
        values = store(rows.select(key, col(value).cast("double").alias("value")))
        runs = store(build_sorted_runs(values, key))
        pending = runs.groupBy(key).agg(
            F.min("low").alias("floor"),
            F.max("high").alias("ceiling"),
            F.sum("count").alias("initial"),
            lit(0).alias("rounds"),
        )
        pass_results = []
        while not (pass_results and pending.isEmpty()):
            groups = _remaining_runs(runs, pending, key).groupBy(key)
            pass_results.append(
                store(groups.applyInPandas(_make_clip_udf(key, num_stddevs), schema))
            )
            pending = (
                pass_results[-1]
                .where(col("kept").isNull())
                .select(key, *_STATE_COLUMNS)
            )
        converged = reduce(DataFrame.unionByName, pass_results).where(col("kept") > 0)
        return materialize(converged.drop("floor", "ceiling"))


def build_sorted_runs(df: DataFrame, key: str) -> DataFrame:
    """Split each group's `value` column into bounded-length arrays, ascending by `_slice` and `_run`."""
    groups = build_ordered_groups(df, [key], ["value"])
    run_number = ceil(row_number().over(groups.within()) / MAX_RUN_VALUES)
    return (
        groups.gathered.withColumn("_run", run_number)
        .groupBy(key, "_slice", "_run")
        .agg(
            count("*").alias("count"),
            avg("value").alias("mean"),
            (var_pop("value") * count("*")).alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            collect_list("value").alias("values"),
        )
        .sortWithinPartitions("_slice", "_run")
    )


def _remaining_runs(runs: DataFrame, pending: DataFrame, key: str) -> DataFrame:
    """Return the runs that overlap each pending interval. Only the first and last include `values`."""
    window = Window.partitionBy(key)
    run_id = struct("_slice", "_run")
    remaining = (
        runs.drop("values")
        .join(pending, key)
        .where((col("high") >= col("floor")) & (col("low") <= col("ceiling")))
        .withColumn(
            "is_end",
            run_id.isin(F.min(run_id).over(window), F.max(run_id).over(window)),
        )
    )
    # These ID sets are small: there are a few slices per shuffle partition, and runs are numbered
    # per slice. Filtering on them as literals lets predicate pushdown skip the other runs.
    boundary_ids = (
        remaining.where("is_end")
        .agg(collect_set("_slice"), collect_set("_run"))
        .first()
    )
    boundary_runs = runs.where(
        col("_slice").isin(boundary_ids[0]) & col("_run").isin(boundary_ids[1])
    )
    join_keys = [key, "_slice", "_run", "is_end"]
    boundary_values = boundary_runs.withColumn("is_end", lit(True)).select(
        *join_keys, "values"
    )
    return remaining.join(boundary_values, join_keys, "left")


def _make_clip_udf(
    key: str, num_stddevs: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the UDF as a closure, which is pickled by value, so executors need not import this package."""

    def clip_group(runs: pd.DataFrame) -> pd.DataFrame:
        inner_runs = runs[~runs["is_end"]]
        values = np.concatenate(list(runs["values"][runs["is_end"]]))
        lower, upper, rounds = (
            runs[name].iloc[0] for name in ("floor", "ceiling", "rounds")
        )
        final_stats = dict.fromkeys(["kept", "low", "high", "mean"])
        while (inner_runs["low"] >= lower).all() and (
            inner_runs["high"] <= upper
        ).all():
            values = values[(values >= lower) & (values <= upper)]
            extremes = np.concatenate([values, inner_runs["low"], inner_runs["high"]])
            if not len(extremes):
                final_stats["kept"] = 0
                break
            low, high = extremes.min(), extremes.max()
            partial_means = np.append(values, inner_runs["mean"])
            weights = np.append(np.ones(len(values), np.int64), inner_runs["count"])
            mean = np.average(partial_means, weights=weights).clip(low, high)
            sum_squares = (
                inner_runs["squares"].sum() + weights @ (partial_means - mean) ** 2
            )
            max_deviation = num_stddevs * np.sqrt(
                sum_squares / max(weights.sum() - 1, 1)
            )
            if not (low < mean - max_deviation or high > mean + max_deviation):
                final_stats = {
                    "kept": weights.sum(),
                    "low": low,
                    "high": high,
                    "mean": mean,
                }
                break
            lower = max(lower, mean - max_deviation)
            upper = min(upper, mean + max_deviation)
            rounds += 1
        group_row = runs[[key, "initial"]].head(1)
        return group_row.assign(
            **final_stats, rounds=rounds, floor=lower, ceiling=upper
        )

    return clip_group
