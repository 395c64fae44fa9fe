"""Streaming jobs match the batch result regardless of arrival order or restarts."""

import os
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from marketlens.catalog import load_reference_sql, get_jobs
from marketlens.sources.files import ChangedSourceError
from marketlens.sources.stored import KeyedTable, StoredTable
from marketlens.sources.tables import (
    COLUMNS,
    SchemaError,
    catalog_source,
    read_table,
    table_path,
)
from marketlens.streaming import queries, totals
from marketlens.streaming.runner import read_table_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_source_file,
    purchase,
    run_sql,
    settings,
    track_rows_read,
    collect_sorted_rows,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in get_jobs().items() if job.__module__ == queries.__name__
}
STREAMED_TABLES = ("purchases", "listing_updates")


def run_interrupted(spark, job, folder):
    """Simulate a crash after a batch is published, then add data, restart and verify the result."""
    data_dir = f"{folder}/data"
    output_dir = f"{folder}/output"
    tables = generate_edge_case_tables(seed=2)
    for table in COLUMNS:
        append_source_file(
            data_dir,
            table,
            tables[table][::3] if table in STREAMED_TABLES else tables[table],
        )
    job(spark, data_dir, output_dir)
    # Without its commit log entry, Spark treats the batch as incomplete and replays it.
    for commit_file in Path(output_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    for table in STREAMED_TABLES:
        append_source_file(data_dir, table, tables[table][1::3])
        append_source_file(data_dir, table, tables[table][2::3])
    assert_same_rows(
        job(spark, data_dir, output_dir), run_sql(data_dir, load_reference_sql(job))
    )
    assert len(StoredTable(spark, f"{output_dir}/published").batches()) >= 3


@pytest.fixture(scope="module")
def interrupted_runs(spark, pool, tmp_path_factory):
    return {
        name: pool.submit(run_interrupted, spark, job, tmp_path_factory.mktemp(name))
        for name, job in STREAMING_JOBS.items()
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(interrupted_runs, name):
    interrupted_runs[name].result()


def test_single_file_is_processed_once_in_multiple_batches(spark, small_dir, tmp_path):
    for _ in range(2):
        daily_df = queries.stream_daily_amounts(spark, small_dir, str(tmp_path))
    assert StoredTable(spark, f"{tmp_path}/published").batches() == [0, 1, 2]
    assert_same_rows(
        daily_df, run_sql(small_dir, load_reference_sql(queries.stream_daily_amounts))
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    append_source_file(tmp_path, "purchases", [purchase(1)])
    queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")
    assert (
        "RocksDB" in (tmp_path / "output" / "checkpoint" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_publishes_only_changed_days(spark, tmp_path):
    on_time = [purchase(1, at="2024-01-01"), purchase(2, at="2024-03-01")]
    for batch in (on_time, [purchase(3, at="2024-01-01")]):
        append_source_file(tmp_path, "purchases", batch)
        queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")
    last_batch_dir = StoredTable(spark, f"{tmp_path}/output/published").folders()[-1]
    assert collect_sorted_rows(spark.read.parquet(last_batch_dir), "purchases") == [
        (2,)
    ]


def test_late_purchase_merges_two_sessions(spark, tmp_path):
    def process_batch(*batch):
        append_source_file(tmp_path, "purchases", batch)
        sessions_df = queries.stream_purchase_sessions(
            spark, tmp_path, f"{tmp_path}/output"
        )
        return collect_sorted_rows(
            sessions_df, "started_at", "ended_at", "transactions"
        )

    start, midpoint, end = (
        datetime(2024, 1, 1, *time) for time in [(12, 0), (12, 30), (13, 0)]
    )
    assert process_batch(purchase(1, at=start), purchase(2, at=end)) == [
        (start, start, 1),
        (end, end, 1),
    ]
    assert process_batch(purchase(3, at=midpoint), purchase(1, at=start)) == [
        (start, end, 3)
    ]


def test_single_file_directory_runs_in_multiple_batches_and_ingests_new_files(
    spark, tmp_path
):
    for txn_ids in (range(6), range(6, 8)):
        append_source_file(tmp_path, "purchases", map(purchase, txn_ids))
        daily_df = queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")
    assert collect_sorted_rows(daily_df, "purchases") == [(8,)]
    assert StoredTable(spark, f"{tmp_path}/output/published").batches() == [0, 1, 2, 3]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    append_source_file(tmp_path, "purchases", [purchase(1)])
    queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(
        append_source_file(tmp_path, "purchases", [purchase(2)]), (old_mtime, old_mtime)
    )
    daily_df = queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")
    assert collect_sorted_rows(daily_df, "purchases") == [(2,)]


def test_rejects_overwritten_source_file(spark, tmp_path):
    write_tables(tmp_path, purchases=[purchase(1)])
    queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")
    write_tables(tmp_path, purchases=[purchase(1), purchase(2)])
    with pytest.raises(ChangedSourceError, match="purchases.parquet"):
        queries.stream_daily_amounts(spark, tmp_path, f"{tmp_path}/output")


def test_deleted_source_file_raises_unless_expiry_is_allowed(spark, tmp_path):
    for txn_id in range(3):
        append_source_file(tmp_path, "purchases", [purchase(txn_id)])
    source_dir = Path(table_path(tmp_path, "purchases"))
    output_dir = f"{tmp_path}/output"
    queries.stream_daily_amounts(spark, tmp_path, output_dir)
    append_source_file(tmp_path, "purchases", [purchase(3)])
    (source_dir / "0.parquet").unlink()
    with pytest.raises(ChangedSourceError, match="0.parquet has vanished"):
        queries.stream_daily_amounts(spark, tmp_path, output_dir)
    daily_df = queries.stream_daily_amounts(
        spark, tmp_path, output_dir, allow_expiry=True
    )
    assert collect_sorted_rows(daily_df, "purchases") == [(4,)]


def test_rejects_catalog_table_as_streaming_source(spark):
    with pytest.raises(SchemaError, match="A stream needs"):
        queries.stream_daily_amounts(spark, catalog_source("game"))


@pytest.mark.parametrize(
    ("name", "columns", "rows"),
    [
        ("stream_buyer_gaps", ["user_id", "positive_purchases"], [(7, 2), (400, 1)]),
        ("stream_item_popularity", ["sales", "buyers"], [(406, 401)]),
    ],
)
def test_batch_looks_up_keys_in_state_store_without_table_scan(
    spark, tmp_path, monkeypatch, name, columns, rows
):
    monkeypatch.setattr(KeyedTable, "read", Mock())
    monkeypatch.setattr(KeyedTable, "_scan", Mock(side_effect=AssertionError))
    for user_ids in (range(400), range(0, 400, 100), [7, 400]):
        append_source_file(
            tmp_path,
            "purchases",
            [purchase(len(user_ids) * 999 + n, n) for n in user_ids],
        )
    append_source_file(tmp_path, "shop_items", [(1, "axe")])
    STREAMING_JOBS[name](spark, tmp_path, f"{tmp_path}/output")
    last_batch_dir = StoredTable(spark, f"{tmp_path}/output/published").folders()[-1]
    assert collect_sorted_rows(spark.read.parquet(last_batch_dir), *columns) == rows


def test_players_table_is_read_once_per_run(spark, small_dir, tmp_path):
    players_df, rows_read = track_rows_read(read_table(spark, small_dir, "players"))
    purchase_stream = read_table_stream(
        spark, small_dir, "purchases", str(tmp_path), batches=4
    )
    totals.aggregate_segment_spend(purchase_stream, players_df, str(tmp_path))
    assert rows_read.value == read_table(spark, small_dir, "players").count()


def test_single_row_batch_scans_one_sessions_partition(spark, tmp_path, monkeypatch):
    def process_batch(rows):
        append_source_file(
            tmp_path,
            "purchases",
            [purchase(n + 99 * len(rows), n, at=at) for n, at in rows],
        )
        queries.stream_purchase_sessions(spark, tmp_path, f"{tmp_path}/output")

    def spy_scan(*args):
        df = original_scan(*args)
        scanned_partitions.update(Path(file).parent.name for file in df.inputFiles())
        return df

    def unpatch_and_read(table):
        monkeypatch.undo()
        return table.read()

    process_batch([(n, datetime(2024, 1 + n % 3, 5)) for n in range(60)])
    scanned_partitions = set()
    original_scan = KeyedTable._scan
    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    monkeypatch.setattr(KeyedTable, "read", unpatch_and_read)
    process_batch([(2, datetime(2024, 3, 9))])
    assert len(scanned_partitions) == 1


@pytest.mark.parametrize(
    ("name", "most_files"),
    [("stream_purchase_sessions", 3 * 4), ("stream_buyer_gaps", 600)],
)
def test_small_batch_writes_one_file_per_partition_within_file_limit(
    spark, tmp_path, name, most_files
):
    rows = [purchase(n, n, at=datetime(2024, 1 + n % 3, 5)) for n in range(600)]
    append_source_file(tmp_path, "purchases", rows)
    assert STREAMING_JOBS[name](spark, tmp_path, f"{tmp_path}/output").count() == 600
    batch_dirs = list((tmp_path / "output" / "published").glob("0*"))
    assert len(batch_dirs) == 3
    for batch_dir in batch_dirs:
        files = list(batch_dir.glob("_part=*/*.parquet"))
        assert len(files) == len({file.parent for file in files}) <= most_files


def test_upsert_writes_one_file_per_partition_with_aqe_disabled(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        KeyedTable(spark, str(tmp_path), ["id"], buckets=4).upsert(
            spark.range(0, 400, 1, 8)
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
