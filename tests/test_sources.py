"""Test schema enforcement on read, scratch storage and stored tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from marketlens.sources.scratch import (
    materialize,
    release,
    scratch_tables,
    get_checkpoint_folder,
)
from marketlens.sources.stored import KeyedTable, StoredTable
from marketlens.sources.tables import SchemaError, read_table, table_path
from tests.support import get_physical_plan, collect_sorted_rows


def test_schema_error_reports_missing_column(spark, tmp_path):
    spark.sql("SELECT 1L AS user_id, 1 AS payer").write.parquet(
        table_path(tmp_path, "players")
    )
    with pytest.raises(SchemaError, match="players: segment_id"):
        read_table(spark, tmp_path, "players")


def test_column_type_mismatch_fails_scan(spark, tmp_path):
    df = spark.sql("SELECT 1L AS user_id, 1L AS segment_id, 'yes' AS payer")
    df.write.parquet(table_path(tmp_path, "players"))
    with pytest.raises(Exception, match="TYPE_MISMATCH.*payer"):
        read_table(spark, tmp_path, "players").collect()


def test_read_drops_extra_columns_and_applies_schema_order(spark, tmp_path):
    df = spark.sql("SELECT 'elf' AS segment, 0 AS extra, 1L AS segment_id")
    df.write.parquet(table_path(tmp_path, "segments"))
    assert collect_sorted_rows(read_table(spark, tmp_path, "segments")) == [(1, "elf")]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    with scratch_tables() as write_scratch:
        source_df = spark.read.parquet(f"{tmp_path}/own")
        scratch_file = Path(
            write_scratch(source_df).inputFiles()[0].removeprefix("file://")
        )
        release(source_df)
        assert scratch_file.exists()
    assert not scratch_file.parent.exists()
    assert source_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_expr = when(col("id") < 90, col("id")).otherwise(
        raise_error("stopped halfway")
    )
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]

    table.replace(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(5,)]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.batches() == [0, 1]
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=3, buckets=1)
    expected = {}
    for version, keys in enumerate([(None, 1, 2), (None, 3), (None, 1), (4,), (1, 5)]):
        table.upsert(
            spark.createDataFrame(
                [(key, version) for key in keys], "key int, version int"
            )
        )
        expected |= dict.fromkeys(keys, version)
        rows = collect_sorted_rows(table.read())
        assert (len(rows), dict(rows)) == (len(expected), expected)
    assert collect_sorted_rows(table.read_keys(spark.range(3).toDF("key"))) == [
        (1, 4),
        (2, 0),
    ]
    assert [Path(folder).name[:8] for folder in table.folders()] == [
        "00000003",
        "00000004",
    ]


def test_lookup_and_compaction_skip_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_layers=2, buckets=8)
    single_row_df = spark.range(7, 8)
    table.replace(spark.range(400))
    for _ in range(2):
        table.upsert(single_row_df)
    assert [
        len(list(layer_dir.glob("_part=*")))
        for layer_dir in sorted(tmp_path.glob("0*"))
    ] == [8, 1, 1]
    assert len(table.read_keys(single_row_df).inputFiles()) == 1
    assert collect_sorted_rows(table.read_keys(single_row_df)) == [(7,)]
    assert table.read().count() == 400


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    def make_batch(step, version):
        return spark.range(0, 20_000, step).select(
            "id", lit(version).alias("version"), xxhash64("id").alias("filler")
        )

    def get_layer_row_counts():
        return [spark.read.parquet(folder).count() for folder in table.folders()]

    table = KeyedTable(spark, str(tmp_path), ["id"], max_layers=3, buckets=2)
    for version, step in enumerate([1, 100, 200, 400]):
        table.upsert(make_batch(step, version))
    assert get_layer_row_counts() == [20_000, 200]
    version_counts_df = table.read().groupBy("version").count()
    assert collect_sorted_rows(version_counts_df) == [
        (0, 19_800),
        (1, 100),
        (2, 50),
        (3, 50),
    ]
    table.upsert(make_batch(1, 4))
    table.upsert(make_batch(100, 5))
    assert get_layer_row_counts() == [20_000]
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (4, 19_800),
        (5, 200),
    ]


def test_lookup_pushes_down_key_range_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=2)
    table.replace(spark.range(400))
    result_df = table.read_keys(spark.range(100, 104))
    assert "GreaterThanOrEqual(id,100), LessThanOrEqual(id,103)" in get_physical_plan(
        result_df
    )
    assert result_df.count() == 4
    assert table.read_keys(spark.range(0)).count() == 0
