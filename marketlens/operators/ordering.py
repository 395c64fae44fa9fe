"""Ordered windows over groups of any size.

A plain window sorts each group in one task. Here large groups are range-partitioned into slices of
similar size, and the window runs per slice. State that crosses slice boundaries comes from a table
with one summary row per slice, which is small enough to broadcast at any data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketlens.operators.joins import join_null_safe
from marketlens.operators.partitions import spread, estimate_num_tasks
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import materialize, release

MIN_SLICE_ROWS = 8192

# Min and max slices per partition. More slices reduce skew, but beyond the minimum they are only
# added up to a total of `_SUFFICIENT_SLICES`.
_SLICES_PER_PARTITION = (2, 16)
_SUFFICIENT_SLICES = 16384
_SAMPLES_PER_SLICE = 16
# Range boundaries are stored in a search tree of this shape, which caps the slices at 262,144.
_TREE_LEVELS = 3
_NODE_BITS = 6
_NODE_FANOUT = 1 << _NODE_BITS


@dataclass(frozen=True)
class OrderedGroups:
    """Rows tagged with their slice id. `is_cut` is true for rows of multi-slice groups.

    `gathered` holds the same rows, repartitioned into tasks of bounded size for window functions.
    """

    rows: DataFrame
    gathered: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_cut: Column

    @property
    def columns(self) -> list[str]:
        """The input columns, excluding internal helper columns."""
        return [
            column for column in self.rows.columns if column not in ("_slice", "_copy")
        ]

    def within(self, *columns: str) -> WindowSpec:
        """Return the ordered window over a slice, optionally also partitioned by `columns`."""
        return Window.partitionBy(*self.keys, "_slice", *columns).orderBy(*self.order)

    def across(self, *columns: str) -> WindowSpec:
        """Return the ordered window over the slice summaries of a group."""
        return Window.partitionBy(*self.keys, *columns).orderBy("_slice")

    def summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of the multi-slice groups, giving a few rows per shuffle partition."""
        return rows.filter(self.is_cut).groupBy(*self.keys, "_slice").agg(*aggregates)

    def carry(self, rows: DataFrame, summaries: DataFrame, *exprs: Column) -> DataFrame:
        """Join `exprs`, evaluated on `summaries`, to `rows`. They are null for single-slice groups."""
        keys = [*self.keys, "_slice"]
        return join_null_safe(
            rows, broadcast(summaries.select(*keys, *exprs)), keys, "left"
        )


def build_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    distinct: bool = False,
) -> OrderedGroups:
    """Group `rows` by `keys` and sort each group, for the operators in `sequences` and `ranking`.

    Each `order` column sorts ascending with nulls first; negate a number to sort descending.
    `distinct` deduplicates the rows, which needs no extra shuffle as duplicates share a slice.

    `rows` is read several times, so it should be a stored or materialized table. Range boundaries
    are sampled and stored as a table; they affect partition balance only, never results. The query
    plan does not depend on the number of boundaries.
    """
    sort_cols = [
        col(column) if isinstance(column, str) else column for column in (*keys, *order)
    ]
    sort_key = struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(sort_cols))
    )
    group_hash = xxhash64(struct(*keys))
    total = rows.count()
    boundaries, has_ties = _sample_range_boundaries(rows, total, sort_key, group_hash)
    if has_ties:
        # More rows share a sort key than fit in a slice. Deduplicate, or add a unique tiebreaker.
        release(boundaries)
        if distinct:
            return build_ordered_groups(materialize(rows.distinct()), keys, order)
        with_tiebreaker = materialize(
            rows.withColumn("_copy", monotonically_increasing_id())
        )
        return build_ordered_groups(with_tiebreaker, keys, [*order, "_copy"])

    if boundaries is None:
        sliced = rows.withColumn("_slice", lit(0))
        partition_keys = keys
        is_split = lit(False)
    else:
        sliced = _with_slice(rows, sort_key, boundaries)
        partition_keys = [*keys, "_slice"]
        split_groups = broadcast(boundaries.select(explode("groups")))
        is_split = group_hash.isin(split_groups) if keys else lit(True)
    if distinct and partition_keys:
        sliced = sliced.repartition(*partition_keys)
    repartitioned = spread(sliced, partition_keys, total)
    if distinct:
        sliced = repartitioned = repartitioned.distinct()
    return OrderedGroups(sliced, repartitioned, keys, order, is_split)


def _sample_range_boundaries(
    rows: DataFrame, total: int, sort_key: Column, group: Column
) -> tuple[DataFrame | None, bool]:
    """Return evenly spaced sort keys for groups larger than a slice, and whether any are equal.

    The boundaries are stored in a single row, with one column per search tree level and the hashes
    of the split groups in `groups`. They are None if no group needs splitting.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), estimate_num_tasks(total)
    )
    min_slices, max_slices = (n * num_partitions for n in _SLICES_PER_PARTITION)
    target_slices = max(min_slices, min(max_slices, _SUFFICIENT_SLICES))
    num_slices = min(total // MIN_SLICE_ROWS, target_slices, _NODE_FANOUT**_TREE_LEVELS)
    if num_slices < 3:
        return None, False
    sample = (
        rows.select(
            struct(sort_key.alias("sort_key"), group.alias("group")).alias("place")
        )
        .sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / total), seed=0)
        .agg(sort_array(collect_list("place")).alias("sample"))
    )
    quantiles = transform(
        sequence(lit(1), lit(num_slices - 1)),
        lambda i: get("sample", (i / num_slices * size("sample")).cast("int")),
    )
    group_window = Window.partitionBy("group").orderBy("sort_key")
    tree = materialize(
        sample.select(inline(quantiles))
        .withColumn("group_cuts", count("*").over(Window.partitionBy("group")))
        .withColumn("tied", lag("sort_key").over(group_window) == col("sort_key"))
        .filter(col("group_cuts") > 1)
        .agg(
            sort_array(collect_list("sort_key")).alias("cuts"),
            collect_set("group").alias("groups"),
            count_if("tied").alias("ties"),
        )
        .select("groups", "ties", *map(_build_tree_level, range(_TREE_LEVELS)))
    )
    num_split_groups, num_ties = tree.select(size("groups"), "ties").first()
    if not num_split_groups:
        release(tree)
        return None, False
    return tree, num_ties > 0


def _build_tree_level(level: int) -> Column:
    """Build the nodes of one level (0 is the root). Each lists the boundaries between its branches."""
    slices_per_branch = _NODE_FANOUT ** (_TREE_LEVELS - 1 - level)
    node_offsets = sequence(lit(0), size("cuts"), lit(slices_per_branch * _NODE_FANOUT))
    branches = sequence(lit(1), lit(_NODE_FANOUT - 1))

    def build_node(offset: Column) -> Column:
        return transform(
            branches, lambda n: get("cuts", offset + n * slices_per_branch - 1)
        )

    return transform(node_offsets, build_node).alias(f"level_{level}")


def _with_slice(rows: DataFrame, sort_key: Column, tree: DataFrame) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before each row, by binary search per level."""
    boundary_type = tree.schema["level_0"].dataType.elementType.elementType
    rows = rows.withColumns(
        {"_sort_key": sort_key.cast(boundary_type), "_slice": lit(0)}
    )
    for level in range(_TREE_LEVELS):
        node = get(tree.select(f"level_{level}").scalar(), "_slice")
        rows = rows.withColumns({"_node": node, "_slice": col("_slice") * _NODE_FANOUT})
        for bit in reversed(range(_NODE_BITS)):
            in_upper_half = (
                f"_sort_key >= get(_node, _slice % {_NODE_FANOUT} + {2**bit - 1})"
            )
            rows = rows.withColumn(
                "_slice", expr(f"_slice + if({in_upper_half}, {2**bit}, 0)")
            )
    # The planner traces join keys back through projections, which would double the expression size
    # at every step. It stops at generators, so the explode acts as an optimization barrier.
    return rows.drop("_sort_key", "_node").withColumn(
        "_slice", explode(array("_slice"))
    )
