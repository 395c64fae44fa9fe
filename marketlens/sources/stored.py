"""Parquet output tables with atomic commits, which stay readable if a job fails mid-write.

Every write goes to a new folder and becomes visible only once its commit marker exists. Nothing is
renamed, overwritten or deleted, so the same code is safe on object stores. A write may include a
batch number, and already committed batches are skipped, which makes retries idempotent.
Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marketlens.operators.joins import broadcast_if_small, join_null_safe, screen
from marketlens.operators.ranking import top_per_group
from marketlens.session import is_aqe_enabled, is_local, get_shuffle_partitions
from marketlens.sources.files import get_folder_size, list_folder, read_text, write_text

MANIFEST_FILE = "_layout"

_BASE = "whole"
_DELTA = "changes"
# Each period has its own buckets, so this multiplies the number of files per write.
_BUCKETS_PER_PERIOD = 4


class Commit(NamedTuple):
    """A committed write."""

    batch_no: int
    kind: str
    folder: str


class _Manifest(NamedTuple):
    """A keyed table's state at one commit. `layers` lists the commits holding each partition."""

    buckets: int
    schema: dict
    layers: dict[str, list[str]]


class StoredTable:
    """A table that supports full overwrites and appends. A `rows_per_file` of 0 means no limit."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int = 0
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rows_per_file = rows_per_file

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return [commit.batch_no for commit in self._commits()]

    def folders(self) -> list[str]:
        """Return the folders used by the current version. Other data folders can be expired."""
        commits = self._commits()
        base_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == _BASE), default=0
        )
        return [commit.folder for commit in commits[base_index:]]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        self._last_commit()
        return self._spark.read.parquet(*self.folders())

    def replace(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Replace the table's contents with `rows`."""
        self._commit(partial(self._write, rows), _BASE, batch_no)

    def append(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Append `rows` to the table."""
        self._commit(partial(self._write, rows), _DELTA, batch_no)

    def _last_commit(self) -> Commit:
        if commits := self._commits():
            return commits[-1]
        raise FileNotFoundError(f"Nothing has been stored in {self._folder}")

    def _commits(self) -> list[Commit]:
        commits = []
        for name in list_folder(self._spark, f"{self._folder}/_commits"):
            batch_no, kind, _ = name.split("-")
            commits.append(Commit(int(batch_no), kind, f"{self._folder}/{name}"))
        return sorted(commits)

    def _commit(
        self,
        write_fn: Callable[[Commit], None],
        kind: str = _BASE,
        batch_no: int | None = None,
    ) -> None:
        committed = self.batches()
        if batch_no in committed:
            return
        if batch_no is None:
            batch_no = max(committed, default=-1) + 1
        name = f"{batch_no:08d}-{kind}-{uuid.uuid4().hex}"
        write_fn(Commit(batch_no, kind, f"{self._folder}/{name}"))
        write_text(self._spark, f"{self._folder}/_commits/{name}")

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        rows.write.option("maxRecordsPerFile", self._rows_per_file).parquet(
            commit.folder
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where the latest write takes precedence.

    Rows are partitioned by a hash bucket of the first key column and by `period`, an integer
    expression that must be determined by the keys. Lookups read only the relevant partitions. An
    upsert writes only its input rows as a new layer, and compacts a partition once it reaches
    `max_layers`. The first write fixes the number of `buckets`, which defaults to the session's
    shuffle partition count, or to the core count in local mode. With a `period` the default is
    four, and large partitions are written by several tasks. Keys are compared null-safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_layers: int = 16,
        buckets: int | None = None,
        period: Column | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._keys = list(keys)
        self._max_layers = max_layers
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = num_cores if is_local(spark) else get_shuffle_partitions(spark)
        self._buckets = buckets or (
            num_tasks if period is None else _BUCKETS_PER_PERIOD
        )
        self._period = lit(0) if period is None else period

    def folders(self) -> list[str]:
        """Return the folders used by the current version. Other data folders can be expired."""
        if not self.batches():
            return []
        names = {name for layers in self._layout().layers.values() for name in layers}
        return sorted(
            {f"{self._folder}/{name}" for name in names} | {self._last_commit().folder}
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        manifest = self._layout()
        return self._current(manifest, list(manifest.layers))

    def upsert(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Insert or replace `rows`, which must be unique by key."""
        self.append(rows, batch_no)

    def read_keys(self, rows: DataFrame) -> DataFrame:
        """Return the latest record for each non-null key in `rows`."""
        stored_df, lookup_count = self._touched_by(rows)
        keys_df = broadcast_if_small(rows.select(*self._keys).distinct(), lookup_count)
        # Files are sorted by key, so min/max statistics let the scan skip data outside this range.
        key = col(self._keys[0])
        in_range_df = stored_df.filter(
            key.between(*rows.agg(F.min(key), F.max(key)).first())
        )
        candidates_df, _ = screen(in_range_df, rows, self._keys)
        return self._latest(candidates_df.join(keys_df, self._keys, "left_semi"))

    def read_near(
        self,
        rows: DataFrame,
        first_period: Column,
        narrow: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the latest records passing `narrow` in the buckets of `rows`, from `first_period`.

        The filter runs before deduplication, so if it keeps a row it must also keep all later
        versions of that key.
        """
        return self._latest(narrow(self._touched_by(rows, first_period)[0]))

    def _touched_by(
        self, rows: DataFrame, first_period: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Return all layers of the partitions that may match `rows`, and the count of `rows`."""
        manifest = self._layout()
        min_period = F.min(self._period if first_period is None else first_period)
        bucket_stats = (
            rows.groupBy(self._bucket(manifest)).agg(min_period, F.count("*")).collect()
        )
        min_part_by_bucket = {
            bucket: period * manifest.buckets + bucket
            for bucket, period, _ in bucket_stats
        }
        partition_layers = (
            (part, name)
            for part, layers in manifest.layers.items()
            if int(part)
            >= min_part_by_bucket.get(int(part) % manifest.buckets, float("inf"))
            for name in layers
        )
        return self._scan(manifest, partition_layers), sum(
            count for *_, count in bucket_stats
        )

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        is_new = commit.kind == _BASE or not self.batches()
        manifest = (
            _Manifest(self._buckets, rows.schema.jsonValue(), {})
            if is_new
            else self._layout()
        )
        layers = {
            part: self._lasting(part, names) for part, names in manifest.layers.items()
        }
        layers_to_compact = {
            part: names[len(layers[part]) :] for part, names in manifest.layers.items()
        }
        if parts_to_compact := [
            part for part, names in layers_to_compact.items() if names
        ]:
            rows = self._overlay(
                self._current(
                    manifest._replace(layers=layers_to_compact), parts_to_compact
                ),
                rows,
            )
        part = self._period.cast("bigint") * manifest.buckets + self._bucket(manifest)
        layer_df = rows.withColumns({"_layer": lit(commit.batch_no), "_part": part})
        # Without AQE, Spark ignores the rebalance hint and each task would write to all partitions.
        shuffle_hint = (
            "rebalance" if is_aqe_enabled(rows.sparkSession) else "repartition"
        )
        sorted_df = layer_df.hint(shuffle_hint, "_part").sortWithinPartitions(
            "_part", *self._keys
        )
        sorted_df.write.partitionBy("_part").parquet(commit.folder)

        for entry in list_folder(self._spark, commit.folder):
            if entry.startswith("_part="):
                layer_names = layers.setdefault(entry.removeprefix("_part="), [])
                layer_names.append(commit.folder.rpartition("/")[2])
        manifest_json = json.dumps(manifest._replace(layers=layers))
        write_text(self._spark, f"{commit.folder}/{MANIFEST_FILE}", manifest_json)

    def _lasting(self, part: str, layers: list[str]) -> list[str]:
        """Return the layers that the next write will not compact.

        The base layer is excluded from compaction while it is over twice the total delta size.
        """
        if len(layers) < max(self._max_layers, 2):
            return layers
        base_size, *delta_sizes = (
            get_folder_size(self._spark, self._place(part, name)) for name in layers
        )
        return layers[:1] if base_size > 2 * sum(delta_sizes) else []

    def _place(self, part: str, name: str) -> str:
        return f"{self._folder}/{name}/_part={part}"

    def _layout(self) -> _Manifest:
        manifest_json = read_text(
            self._spark, f"{self._last_commit().folder}/{MANIFEST_FILE}"
        )
        return _Manifest(*json.loads(manifest_json))

    def _bucket(self, manifest: _Manifest) -> Column:
        key_type = StructType.fromJson(manifest.schema)[self._keys[0]].dataType
        return pmod(xxhash64(col(self._keys[0]).cast(key_type)), lit(manifest.buckets))

    def _scan(
        self, manifest: _Manifest, partition_layers: Iterable[tuple[str, str]]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("_layer", "integer")
        return self._spark.read.schema(schema).parquet(
            *(self._place(*layer) for layer in partition_layers)
        )

    def _current(self, manifest: _Manifest, parts: Sequence[str]) -> DataFrame:
        """Return the current rows of `parts`. Only the smaller delta layers need deduplication."""
        base_df = self._scan(
            manifest, ((part, manifest.layers[part][0]) for part in parts)
        ).drop("_layer")
        delta_layers = [
            (part, name) for part in parts for name in manifest.layers[part][1:]
        ]
        if not delta_layers:
            return base_df
        delta_df = self._scan(manifest, delta_layers)
        candidates_df, unchanged_df = screen(base_df, delta_df, self._keys)
        return self._overlay(candidates_df, self._latest(delta_df)).unionByName(
            unchanged_df
        )

    def _latest(self, layers: DataFrame) -> DataFrame:
        latest_df = top_per_group(layers, self._keys, [desc("_layer")], 1, "_place")
        return latest_df.drop("_layer", "_place")

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(delta_df)


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the table in `folder` with `rows`, and read it back."""
    table = StoredTable(rows.sparkSession, folder)
    table.replace(rows)
    return table.read()
