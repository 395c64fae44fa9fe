"""Exact one-dimensional k-nearest-neighbour search within a lookback window."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.partitions import spread
from marketlens.operators.ranking import top_per_group
from marketlens.operators.sequences import with_running_total
from marketlens.sources.scratch import Store, materialize, scratch_tables

_PERIODS_PER_LOOKBACK = 2
_SEARCH_RADIUS_GROWTH = 8


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the `count` candidates nearest in `value` to each probe, within the probe's group.

    Only candidates dated 0 to `lookback_days` before the probe are eligible. Distances are rounded
    to `digits` decimals, and ties are broken by the later `day`, then the smaller `identifier`.

    The distinct candidate values in each group and period are ranked. An equi-join on rank buckets
    pairs each probe only with values a few ranks from its own, so the cost per probe is
    independent of value density. The search radius grows only while an unvisited value could be
    as close as the probe's farthest neighbour.
    """

    keys: Sequence[str]
    value: str
    day: str
    identifier: str
    count: int
    lookback_days: int
    digits: int

    @property
    def probe_columns(self) -> list[str]:
        """The columns that determine a probe's neighbours."""
        return [*self.keys, self.value, self.day]

    def run(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return one row per distinct matched probe, with a `neighbours` array, nearest first.

        Each element holds the 1-based rank (`place`), distance (`gap`) and full `candidate` row.
        """
        results, radius = [], 2 * self.count
        with scratch_tables() as store:
            pending, offered = self._ranked(probes, candidates, store)
            while not (results and pending.isEmpty()):
                matches = store(self._within(pending, offered, radius))
                kth_distance, boundary_distance = get("neighbours", self.count - 1)[
                    "gap"
                ], col("horizon")
                is_final = boundary_distance.isNull() | (
                    kth_distance < boundary_distance
                ).eqNullSafe(True)
                results.append(matches.filter(is_final & (size("neighbours") > 0)))
                pending = matches.filter(~is_final).select(*pending.columns)
                radius *= _SEARCH_RADIUS_GROWTH
            combined = reduce(DataFrame.unionByName, results)
            return materialize(combined.select(*self.probe_columns, "neighbours"))

    def _ranked(
        self, probes: DataFrame, candidates: DataFrame, store: Store
    ) -> tuple[DataFrame, DataFrame]:
        """Return the probes and candidates with their `_period` and value rank.

        The rank (`_rank` for probes, `_other_rank` for candidates) is the number of distinct
        candidate values at or below the row's own. `_is_first` flags exactly one candidate per
        group, period and value.
        """

        def to_period(epoch_day: Column) -> Column:
            return floor(epoch_day / (self.lookback_days // _PERIODS_PER_LOOKBACK + 1))

        period_probes = probes.select(
            *self.probe_columns, to_period(unix_date(self.day)).alias("_period")
        )
        periods = sequence(to_period(col("_first_day")), to_period(col("_last_day")))
        offered = store(self._eligible(candidates)).withColumn(
            "_period", explode(periods)
        )
        join_keys = [*self.keys, "_period", self.value]
        distinct_values = store(
            offered.select(*join_keys, lit(1).alias("_on_offer"))
            .union(period_probes.select(*join_keys, lit(0)))
            .groupBy(*join_keys)
            .agg(F.max("_on_offer").alias("_on_offer"))
        )
        ordered_groups = build_ordered_groups(
            distinct_values, join_keys[:-1], [self.value]
        )
        ranks = store(
            with_running_total(ordered_groups, col("_on_offer"), "_rank", "_ranks")
        )
        estimated_rows = distinct_values.count() + offered.count()

        def join_ranks(df: DataFrame) -> DataFrame:
            # Force a sort-merge join: ranks compress so well that Spark would broadcast millions.
            return spread(df, join_keys, estimated_rows).join(
                ranks.drop("_on_offer").hint("merge"), join_keys
            )

        is_first = (
            row_number().over(Window.partitionBy(*join_keys).orderBy("_first_day")) == 1
        )
        ranked_candidates = (
            join_ranks(offered).drop("_ranks").withColumnRenamed("_rank", "_other_rank")
        )
        return store(join_ranks(period_probes.distinct())), store(
            ranked_candidates.withColumn("_is_first", is_first)
        )

    def _eligible(self, candidates: DataFrame) -> DataFrame:
        """Compute the range of probe dates for which each candidate is eligible.

        The range ends early once `count` higher-priority candidates have the same value, so even
        a frequent value contributes at most `count` candidates on any day.
        """
        top_candidates = top_per_group(
            candidates, self.probe_columns, [asc(self.identifier)], self.count, "_place"
        )
        epoch_day = unix_date(self.day)
        value_window = Window.partitionBy(*self.keys, self.value).orderBy(
            self.day, desc("_place")
        )
        superseded_on = lead(epoch_day, self.count).over(value_window)
        return top_candidates.select(
            *self.keys,
            self.value,
            struct(*candidates.columns).alias("candidate"),
            epoch_day.alias("_first_day"),
            least(epoch_day + self.lookback_days, superseded_on - 1).alias("_last_day"),
        )

    def _within(self, probes: DataFrame, offered: DataFrame, radius: int) -> DataFrame:
        """Find each probe's `neighbours` among the `radius` values on either side of its own.

        `horizon` is the distance to the nearest search boundary with unvisited values beyond it,
        or null if all values were visited.
        """
        probe_rank = col("_rank")
        candidate_rank = col("_other_rank")
        min_rank = probe_rank - radius + 1
        max_rank = probe_rank + radius
        rank_buckets = sequence(floor(min_rank / radius), floor(max_rank / radius))
        has_values_beyond = candidate_rank.between(2, col("_ranks") - 1)
        # The boundary distance depends only on the value, so one candidate per value is enough.
        is_boundary = (
            candidate_rank.isin(min_rank, max_rank)
            & has_values_beyond
            & col("_is_first")
        )
        is_eligible = unix_date(self.day).between(col("_first_day"), col("_last_day"))
        # One window ranks both eligible and boundary pairs, so a pair that is both is emitted twice.
        eligibility_flags = array_compact(
            array(when(is_eligible, True), when(is_boundary, False))
        )
        distance = F.round(
            F.abs(col(self.value) - col("candidate")[self.value]), self.digits
        )
        join_keys = [*self.keys, "_period", "_cell"]
        # In the first pass a probe joins 4 * count values, each with up to `count` candidates.
        estimated_rows = probes.count() * 4 * self.count**2 + offered.count()
        pairs = (
            spread(
                probes.withColumn("_cell", explode(rank_buckets)),
                join_keys,
                estimated_rows,
            )
            .hint("merge")
            .join(
                offered.drop(self.value).withColumn(
                    "_cell", floor(candidate_rank / radius)
                ),
                join_keys,
            )
            .filter(
                candidate_rank.between(min_rank, max_rank) & (is_eligible | is_boundary)
            )
            .select(
                "*",
                distance.alias("gap"),
                explode(eligibility_flags).alias("_eligible"),
            )
        )
        order = [
            asc("gap"),
            desc("_first_day"),
            col("candidate")[self.identifier].asc(),
        ]
        nearest = top_per_group(
            pairs, [*self.probe_columns, "_eligible"], order, self.count
        )
        neighbour = when(col("_eligible"), struct("place", "gap", "candidate"))
        return nearest.groupBy(*probes.columns).agg(
            sort_array(collect_list(neighbour)).alias("neighbours"),
            F.min(when(~col("_eligible"), col("gap"))).alias("horizon"),
        )
