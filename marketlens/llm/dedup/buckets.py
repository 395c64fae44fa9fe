"""Range-partition suffixes into buckets with a multi-level shuffle.

Entries are shuffled in compressed blocks, one per destination. With too many destinations, the
blocks would be too small to compress well, so each task writes to at most `fan_out` of them: first
to coarse bucket ranges, then to finer ranges within each. The splitters stay in a DataFrame, and
each task receives only the ones it needs, together with its shuffle blocks.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from marketlens.functions.numbers import whole_quotient
from marketlens.llm.dedup.suffixes import (
    MATCH_SCHEMA,
    SHUFFLE_BLOCK_SCHEMA,
    SuffixIndex,
)
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_row_number
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import Store, release

_SAMPLES_PER_BUCKET = 256
# Later shuffle levels process the coarse ranges in waves, limiting extra disk usage to one wave.
_NUM_WAVES = 16


@dataclass(frozen=True)
class SuffixBuckets:
    """Range partitions of `index`, each with about `suffixes` entries and sorted by one task."""

    index: SuffixIndex
    suffixes: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A task must deal to at least two destinations")

    def search(self, texts: DataFrame, store: Store) -> DataFrame:
        """Search all buckets and return the materialized matches."""
        splitters = self._splitters(texts, store)
        num_buckets = splitters.count() + 1
        bucket = col("bucket")
        widths = compute_range_widths(num_buckets, self.fan_out)
        coarse_keys = (
            splitters.filter(col("number") % widths[0] == 0).select("key").collect()
        )
        partition_fn = partial(
            self.index.deal, splitters=[bytes(key) for (key,) in coarse_keys]
        )
        blocks = texts.mapInArrow(partition_fn, SHUFFLE_BLOCK_SCHEMA)
        if len(widths) == 1:
            return store(
                self._search_wave(blocks, splitters, widths, range(num_buckets))
            )

        # Hash-distribute each range's blocks over as many tasks as the range has buckets.
        range_start = bucket * widths[0]
        task_id = range_start + pmod(
            F.hash("numbers"), least(lit(widths[0]), num_buckets - range_start)
        )
        wave_size = widths[0] * math.ceil(num_buckets / widths[0] / _NUM_WAVES)
        blocks = store(
            blocks.withColumns(
                {"bucket": task_id, "wave": range_start - range_start % wave_size}
            ),
            "wave",
        )
        matches = []
        for start in range(0, num_buckets, wave_size):
            wave_blocks = blocks.filter(col("wave") == start).drop("wave")
            wave = range(start, min(start + wave_size, num_buckets))
            matches.append(
                store(self._search_wave(wave_blocks, splitters, widths, wave))
            )
        release(blocks)
        return reduce(DataFrame.union, matches)

    def _splitters(self, texts: DataFrame, store: Store) -> DataFrame:
        """Sample the exclusive lower-bound `key` of each bucket, with its 1-based `number`.

        Every non-empty partition of the sample contributes at least one splitter.
        """
        sample_interval = max(self.suffixes // _SAMPLES_PER_BUCKET, 1)
        sample_fn = partial(self.index.sample_keys, one_in=sample_interval)
        sample = store(texts.mapInArrow(sample_fn, "key binary"))
        index_in_partition = monotonically_increasing_id() % 2**33
        splitter_keys = store(
            sample.repartitionByRange(get_shuffle_partitions(texts.sparkSession), "key")
            .sortWithinPartitions("key")
            .filter(index_in_partition % (self.suffixes // sample_interval) == 0)
        )
        numbered = with_row_number(build_ordered_groups(splitter_keys, [], ["key"]))
        return store(
            numbered.select(col("position").cast("int").alias("number"), "key")
        )

    def _search_wave(
        self, blocks: DataFrame, splitters: DataFrame, widths: list[int], wave: range
    ) -> DataFrame:
        """Run one wave through the remaining shuffle levels, then sort and search each bucket."""
        number, bucket = col("number"), col("bucket")
        splitters = splitters.filter(number.between(wave.start, wave.stop))

        def colocate_with_splitters(
            df: DataFrame, task_splitters: DataFrame
        ) -> DataFrame:
            task_splitters = task_splitters.filter(bucket.between(wave[0], wave[-1]))
            combined = df.unionByName(task_splitters, allowMissingColumns=True)
            return combined.repartitionById(
                len(wave), (bucket - wave.start).cast("int")
            )

        for width, next_width in pairwise(widths):
            task_ids = sequence(col("range") * width, (col("range") + 1) * width - 1)
            level_splitters = (
                splitters.filter((number % next_width == 0) & (number % width != 0))
                .groupBy(whole_quotient(number, lit(width)).cast("int").alias("range"))
                .agg(collect_list("key").alias("splitters"))
                .select("splitters", explode(task_ids).alias("bucket"))
            )
            partition_fn = partial(
                self.index.deal_further,
                width=width,
                finer=next_width,
                buckets=wave.stop,
            )
            blocks = colocate_with_splitters(blocks, level_splitters).mapInArrow(
                partition_fn, SHUFFLE_BLOCK_SCHEMA
            )

        adjacent_buckets = explode(array(number - 1, number)).alias("bucket")
        boundaries = splitters.select(array("key").alias("splitters"), adjacent_buckets)
        return colocate_with_splitters(blocks, boundaries).mapInArrow(
            self.index.search_bucket, MATCH_SCHEMA
        )


def compute_range_widths(buckets: int, fan_out: int) -> list[int]:
    """Return the buckets per range at each level, down to 1, with fan-out even across levels."""
    num_levels = 1
    while fan_out**num_levels < buckets:
        num_levels += 1
    level_fan_out = next(n for n in range(1, fan_out + 1) if n**num_levels >= buckets)
    return [level_fan_out**level for level in reversed(range(num_levels))]
