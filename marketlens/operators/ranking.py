"""Row numbers, n-tiles and ranks, without sorting a whole group in one task."""

import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from marketlens.functions.numbers import to_integer_ratio, whole_quotient
from marketlens.operators.ordering import OrderedGroups, build_ordered_groups
from marketlens.operators.sequences import with_running_total, with_run_ids
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import checkpoint_partitions

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000

_MEASURE_COLUMN = "_measure"
_VALUE_COLUMN = "_value"
_RESULT_COLUMN = "_result"


def with_row_number(groups: OrderedGroups) -> DataFrame:
    """Add each row's 1-based `position` in its group, and the group size as `group_rows`."""
    return with_running_total(groups, lit(1), "position", "group_rows")


def with_ntile(groups: OrderedGroups, tiles: int, name: str = "tile") -> DataFrame:
    """Split each ordered group into `tiles` buckets, numbered from 1, like SQL's NTILE.

    Bucket sizes differ by at most one, with the larger buckets first.
    """
    row_index = col("position") - 1
    tile_size = whole_quotient(col("group_rows"), lit(tiles))
    remainder = col("group_rows") % tiles
    tile = when(
        row_index < remainder * (tile_size + 1),
        whole_quotient(row_index, tile_size + 1),
    ).otherwise(whole_quotient(row_index - remainder, tile_size))
    return with_row_number(groups).select(
        *groups.columns, (tile + 1).cast("int").alias(name)
    )


def with_ntile_scores(
    rows: DataFrame, identifier: str, measures: Mapping[str, Column], tiles: int
) -> DataFrame:
    """Add a global ascending n-tile for each named measure, breaking ties by `identifier`."""
    groups = build_ordered_groups(
        _unpivot_measures(rows, measures),
        [_MEASURE_COLUMN],
        [_VALUE_COLUMN, identifier],
    )
    return _pivot_measures(
        with_ntile(groups, tiles, _RESULT_COLUMN), rows.columns, measures
    )


def with_dense_ranks(
    rows: DataFrame, identifier: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add a global dense rank for each named, non-null measure, with 1 for the largest value.

    Equal values share a rank and leave no gap. `identifier` must be unique.
    """
    groups = build_ordered_groups(
        _unpivot_measures(rows, measures),
        [_MEASURE_COLUMN],
        [-col(_VALUE_COLUMN), identifier],
    )
    return _pivot_measures(
        with_run_ids(groups, _VALUE_COLUMN, operator.ne, _RESULT_COLUMN),
        rows.columns,
        measures,
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the top `limit` rows per group, numbered from 1. `order` supports `asc` and `desc`.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def keep_largest_groups(
    groups: DataFrame, key: str, size: str, fraction: float = 0.5
) -> DataFrame:
    """Keep the largest `fraction` of the groups, rounded up. Expects one row per group.

    Ties are broken by the smaller key. The null key sorts last among ties and occupies a rank, but
    is never returned. Ranking runs in one task, so use a low-cardinality key such as the city.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The share to keep lies above 0 and at most at 1, not at {fraction}"
        )
    numerator, denominator = to_integer_ratio(fraction)
    size_window = Window.orderBy(desc(size), asc_nulls_last(key))
    row_index = F.row_number().over(size_window) - 1
    num_groups = count("*").over(Window.partitionBy())
    flagged = groups.withColumn(
        _RESULT_COLUMN, row_index.cast("bigint") * denominator < num_groups * numerator
    )
    return flagged.filter(col(_RESULT_COLUMN) & col(key).isNotNull()).drop(
        _RESULT_COLUMN
    )


def sort_and_number(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Sort globally and add a 1-based row number. Output file names sort in the same order."""
    num_partitions = min(get_shuffle_partitions(rows.sparkSession), MAX_ORDERED_FILES)
    sorted_rows = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    checkpointed = checkpoint_partitions(
        sorted_rows.withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Ids are consecutive within a partition, so one offset per partition closes the gaps.
    cumulative_rows = F.sum("_rows").over(Window.orderBy("_partition"))
    offsets = (
        checkpointed.groupBy("_partition")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select("_partition", (cumulative_rows - col("_last_id")).alias("_shift"))
    )
    return checkpointed.join(broadcast(offsets), "_partition").select(
        (col("_id") + col("_shift")).alias(name), *rows.columns
    )


def _unpivot_measures(rows: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Unpivot to one row per input row and measure, so all measures are ranked in one shuffle."""
    return rows.select(
        "*", posexplode(array(*measures.values())).alias(_MEASURE_COLUMN, _VALUE_COLUMN)
    )


def _pivot_measures(
    unpivoted: DataFrame, columns: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    return unpivoted.groupBy(*columns).agg(
        *(
            F.max(when(col(_MEASURE_COLUMN) == index, col(_RESULT_COLUMN))).alias(name)
            for index, name in enumerate(measures)
        )
    )
