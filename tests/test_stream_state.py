"""Verify that streams read state only for the keys in each micro-batch and update it correctly."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from marketlens.catalog import load_reference_sql
from marketlens.sources.stored import StoredTable
from marketlens.sources.tables import COLUMNS, table_path
from marketlens.streaming import lookups, queries
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_source_file,
    sum_plan_metric,
    purchase,
    run_sql,
    settings,
    stopping,
    collect_sorted_rows,
)

NUM_KEYS = 5000
ONE_PERCENT_KEYS = range(0, NUM_KEYS, 100)


def change(
    update_id, listing_id, day, change_type="update", days_listed=None, price=None
):
    return (
        update_id,
        listing_id,
        datetime(2024, 1, day),
        change_type,
        None,
        days_listed,
        price,
        None,
    )


def unit(listing_id, city_id):
    return listing_id, city_id, None, None, None, None, None


@pytest.fixture
def started(monkeypatch):
    """Record the streaming queries that a test starts, in order."""
    started_queries = []
    original_start = DataStreamWriter.start

    def start_and_record(*args, **kwargs):
        started_queries.append(original_start(*args, **kwargs))
        return started_queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    return started_queries


def get_input_and_updated_row_counts(query):
    """Return a query's input row count across all sources and its updated state row count."""
    batches = query.recentProgress
    updated_row_counts = (
        state.numRowsUpdated for batch in batches for state in batch.stateOperators
    )
    return sum(batch.numInputRows for batch in batches), sum(updated_row_counts)


def corrupt_parquet_files(folder):
    """Overwrite the Parquet files under `folder` with invalid bytes so any scan of them fails."""
    assert (files := list(Path(folder).rglob("*.parquet")))
    for file in files:
        file.write_bytes(b"unreadable")


def test_listing_stream_updates_state_only_for_changed_keys(spark, tmp_path, started):
    append_source_file(
        tmp_path, "listings", [(n, None, None, 1.0) for n in range(NUM_KEYS)]
    )
    append_source_file(tmp_path, "units", [unit(n, 1) for n in range(NUM_KEYS)])
    append_source_file(tmp_path, "listing_updates", [change(-1, 0, 1, price=1.0)])
    queries.stream_listing_state(spark, tmp_path, f"{tmp_path}/output")
    append_source_file(
        tmp_path,
        "listing_updates",
        [change(n, n, 2, price=101.0) for n in ONE_PERCENT_KEYS],
    )
    city_totals_df = queries.stream_listing_state(spark, tmp_path, f"{tmp_path}/output")
    assert collect_sorted_rows(city_totals_df) == [(1, NUM_KEYS, 0, 2.0)]
    # Each change is read twice: once from the change feed and once as an acknowledgement.
    assert get_input_and_updated_row_counts(started[-1]) == (
        2 * len(ONE_PERCENT_KEYS),
        2 * len(ONE_PERCENT_KEYS),
    )


def test_changes_apply_once_after_failure_between_totals_and_ack_writes(
    spark, tmp_path
):
    def run_stream():
        return collect_sorted_rows(
            queries.stream_listing_state(spark, tmp_path, f"{tmp_path}/output")
        )

    append_source_file(
        tmp_path, "listings", [(1, None, None, 10.0), (2, None, None, 20.0)]
    )
    append_source_file(tmp_path, "units", [unit(1, 7), unit(2, 7), unit(3, 8)])
    for changes in (
        [change(1, 1, 5, price=30.0), change(2, 2, 5, "delete")],
        [change(3, 1, 6, price=40.0), change(4, 3, 6, "insert", days_listed=2.0)],
        [
            change(5, 2, 4, price=99.0),
            change(6, 1, 6, price=50.0),
            change(7, 4, 1, price=6.0),
        ],
    ):
        append_source_file(tmp_path, "listing_updates", changes)
    # There are three writes before the stream starts, then two per micro-batch.
    with pytest.raises(Exception, match="InterruptedError"), stopping(
        StoredTable, "replace", 7
    ):
        run_stream()
    assert run_stream() == [(None, 1, 0, 6.0), (7, 1, 0, 50.0), (8, 0, 1, None)]


def test_purchase_ingest_updates_state_only_for_batch_keys(spark, tmp_path, started):
    append_source_file(tmp_path, "players", [(n, n % 7, 1) for n in range(NUM_KEYS)])
    append_source_file(tmp_path, "purchases", [purchase(0, 0)])
    queries.stream_purchase_ingest(spark, tmp_path, f"{tmp_path}/output")
    corrupt_parquet_files(tmp_path / "output" / "entries")
    duplicates = [purchase(100, 100)] * 20_000
    append_source_file(
        tmp_path, "purchases", [purchase(n, n) for n in ONE_PERCENT_KEYS] + duplicates
    )
    ingested_df = queries.stream_purchase_ingest(spark, tmp_path, f"{tmp_path}/output")
    assert collect_sorted_rows(ingested_df, "user_id", "segment_id") == [
        (n, n % 7) for n in ONE_PERCENT_KEYS
    ]
    # Each transaction and each user is shuffled once, regardless of the number of duplicates.
    last_batch_plan = started[-1]._jsq.streamingQuery().lastExecution().executedPlan()
    assert sum_plan_metric(last_batch_plan, "shuffleRecordsWritten") == 2 * len(
        ONE_PERCENT_KEYS
    )
    assert get_input_and_updated_row_counts(started[-1])[1] == 2 * len(ONE_PERCENT_KEYS)


def test_later_purchases_reflect_player_updates_inserts_and_deletes(spark, tmp_path):
    def ingest_with_players(players, first_txn_id):
        pq.write_table(
            make_arrow_table("players", players), table_path(tmp_path, "players")
        )
        append_source_file(
            tmp_path, "purchases", [purchase(first_txn_id + n, n) for n in range(4)]
        )
        return queries.stream_purchase_ingest(spark, tmp_path, f"{tmp_path}/output")

    ingest_with_players([(0, 5, 1), (1, 5, 1), (2, 5, 1)], 10)
    # This run is interrupted after writing a change to player 0; the next run reverts that change.
    with stopping(lookups, "write_text", 2):
        ingest_with_players([(0, 9, 1), (1, 5, 1), (2, 5, 1)], 10)
    ingested_df = ingest_with_players([(0, 5, 1), (1, None, None), (3, 6, 0)], 20)
    assert collect_sorted_rows(ingested_df, "txn_id", "segment_id", "registered") == [
        *[(10, 5, True), (11, 5, True), (12, 5, True), (13, None, False)],
        *[(20, 5, True), (21, None, True), (22, None, False), (23, 6, True)],
    ]
    entries_df = spark.read.parquet(
        f"{tmp_path}/output/entries", recursiveFileLookup=True
    )
    assert entries_df.count() == 3 + 1 + 4


def test_buyer_gap_state_is_bucketed_and_survives_shuffle_partition_change(
    spark, tmp_path, started
):
    def append_and_verify(rows):
        append_source_file(tmp_path, "purchases", rows)
        result_df = queries.stream_buyer_gaps(spark, tmp_path, f"{tmp_path}/output")
        assert_same_rows(
            result_df, run_sql(tmp_path, load_reference_sql(queries.stream_buyer_gaps))
        )

    def make_repeat_purchases(month):
        timestamps = (
            datetime(2024, month, 1 + n % 28, microsecond=n % 11) for n in range(900)
        )
        return [
            purchase(n, n % 19, amount=str(n % 3), at=ts)
            for n, ts in enumerate(timestamps)
        ]

    for table_name in COLUMNS.keys() - {"purchases"}:
        append_source_file(tmp_path, table_name, [])
    append_and_verify(
        [purchase(n, n) for n in range(NUM_KEYS)] + make_repeat_purchases(6)
    )
    assert get_input_and_updated_row_counts(started[-1])[1] < NUM_KEYS / 10
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        append_and_verify(make_repeat_purchases(3)[:300])
