"""Tests for warehouse loads, merges and exports: stored output, idempotency and failure recovery."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from marketlens.catalog import load_reference_sql
from marketlens.operators import ranking
from marketlens.sources.dumps import get_dump_path, write_dump
from marketlens.sources.stored import KeyedTable, StoredTable
from marketlens.sources.tables import BASE_TABLES, read_table, table_path
from marketlens.warehouse import queries
from marketlens.warehouse.daily_totals import DailyItemTotals
from marketlens.warehouse.dump_load import DumpError, load_dump
from marketlens.warehouse.listing_changes import merge_changes
from marketlens.warehouse.purchase_feed import merge_feed
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_source_df,
    purchase,
    run_sql,
    settings,
    stopping,
    collect_sorted_rows,
)

# Synthetic strings chosen to stress CSV quoting, escaping and null handling.
EDGE_CASE_FRAGMENTS = [
    "",
    " ",
    '"',
    "\\",
    ",",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "\ufeff",
    "\u2028",
    "\\N",
    "null",
    "😀",
]
ROUND_TRIP_TABLES = {
    "shop_items": list(
        enumerate(
            [None, "x" * 50_000, *map("".join, product(EDGE_CASE_FRAGMENTS, repeat=3))]
        )
    ),
    "listings": [
        (1, date.min, 0.1 + 0.2, 1e308),
        (2, date.max, -5e-324, None),
        (3, None, None, None),
    ],
    "purchases": [
        *[purchase(1, amount="-9999999999999999.99", at="2024-03-10 02:30:00.000001")]
        * 2,
        purchase(2, None, None, None, None),
    ],
}


@pytest.mark.parametrize("table", ROUND_TRIP_TABLES)
def test_dump_round_trip_preserves_all_values(spark, tmp_path, table):
    write_dump(
        make_source_df(spark, table, ROUND_TRIP_TABLES[table]), f"{tmp_path}/dump"
    )
    loaded_df = load_dump(spark, f"{tmp_path}/dump", table, f"{tmp_path}/table")
    assert loaded_df.toArrow().sort_by(loaded_df.columns[0]) == make_arrow_table(
        table, ROUND_TRIP_TABLES[table]
    )


# Synthetic dumps that are deliberately malformed.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("segment_id,user_id,payer\n1,2,0\n", "header"),
        ("user_id,segment_id\n1,2\n", "header"),
        ("user_id,segment_id,payer\n1,2,maybe\n", "unreadable"),
        ("user_id,segment_id,payer\n1,2\n", "unreadable"),
    ],
)
def test_rejects_malformed_dump_and_preserves_previous_load(
    spark, tmp_path, text, complaint
):
    (tmp_path / "good.csv").write_text("user_id,segment_id,payer\n7,,1\n")
    (tmp_path / "bad.csv").write_text(text)
    load_dump(spark, f"{tmp_path}/good.csv", "players", f"{tmp_path}/table")
    with pytest.raises(DumpError, match=complaint):
        load_dump(spark, f"{tmp_path}/bad.csv", "players", f"{tmp_path}/table")
    assert collect_sorted_rows(StoredTable(spark, f"{tmp_path}/table").read()) == [
        (7, None, 1)
    ]


@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"], indirect=True)
def test_control_totals_match_source_tables(spark, data_dir, tmp_path):
    expected = []
    for table in BASE_TABLES:
        write_dump(read_table(spark, data_dir, table), get_dump_path(tmp_path, table))
        source = pq.read_table(table_path(data_dir, table))
        for field in source.schema:
            values = source[field.name].drop_null().to_pylist()
            char_count = sum(map(len, values)) if field.type == "string" else None
            expected.append(
                (
                    table,
                    field.name,
                    len(source),
                    len(source) - len(values),
                    len(set(values)),
                    char_count,
                )
            )
    assert collect_sorted_rows(queries.csv_dump_load(spark, tmp_path)) == sorted(
        expected
    )


def test_invalid_records_are_quarantined_once_with_raw_values(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        queries.purchase_feed_load(spark, awkward_dir, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "purchase_feed")
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted").read()
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert set(collect_sorted_rows(accepted_df, "status")) == {("ok",)}
    assert set(collect_sorted_rows(quarantine_df, "status")) == {
        ("no_txn_id",),
        ("bad_amount",),
        ("bad_time",),
    }
    assert collect_sorted_rows(quarantine_df, *feed_df.columns) == collect_sorted_rows(
        feed_df.join(accepted_df, "record_id", "left_anti")
    )


@pytest.mark.parametrize(
    "merge", [queries.purchase_feed_merge, queries.listing_updates_merge]
)
def test_merge_recovers_from_failure_and_rerun_is_noop(
    spark, awkward_dir, tmp_path, merge
):
    table = StoredTable(spark, str(tmp_path))
    with stopping(KeyedTable, "upsert", at_call=1):
        merge(spark, awkward_dir, str(tmp_path))
    assert table.batches() == [0]
    assert not table.read().isEmpty()

    for _ in range(2):
        merged_df = merge(spark, awkward_dir, str(tmp_path))
        assert_same_rows(merged_df, run_sql(awkward_dir, load_reference_sql(merge)))
        assert table.batches() == [0, 1]


def test_feeds_are_merged_incrementally(spark, tmp_path):
    purchases_df = make_source_df(
        spark, "purchases", [purchase(1), purchase(1), purchase(2)]
    )
    for day, amounts in enumerate([{1: "11", 2: "12", 3: "13"}, {1: "10", 3: "14"}], 1):
        records = [
            (
                10 * day + txn_id,
                datetime(2025, 1, day),
                txn_id,
                1,
                1,
                amount,
                "2024-01-01 12:00:00",
            )
            for txn_id, amount in amounts.items()
        ]
        merged_df = merge_feed(
            purchases_df, make_source_df(spark, "purchase_feed", records), str(tmp_path)
        )
    expected = [(1, 10, "unchanged"), (2, 12, "updated"), (3, 14, "inserted")]
    assert collect_sorted_rows(merged_df, "txn_id", "amount", "outcome") == expected


@pytest.mark.parametrize("order", [1, -1])
def test_feed_merge_is_order_independent(spark, tmp_path, order):
    def make_record(record_id, day, txn_id, amount):
        return (
            record_id,
            datetime(2025, 1, day),
            txn_id,
            1,
            1,
            amount,
            "2024-01-01 12:00:00",
        )

    purchases_df = make_source_df(spark, "purchases", [purchase(1), purchase(2)])
    newer_feed = [
        make_record(1, 9, 1, "99"),
        make_record(2, 9, 2, "10"),
        make_record(6, 5, 3, "7"),
    ]
    older_feed = [
        make_record(3, 2, 1, "11"),
        make_record(4, 2, 2, "12"),
        make_record(5, 5, 3, "6"),
    ]
    for feed in [newer_feed, older_feed][::order]:
        merged_df = merge_feed(
            purchases_df, make_source_df(spark, "purchase_feed", feed), str(tmp_path)
        )
    expected = [(1, 99, "updated"), (2, 10, "unchanged"), (3, 7, "inserted")]
    assert collect_sorted_rows(merged_df, "txn_id", "amount", "outcome") == expected


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path
):
    def make_change(update_id, listing_id, day, operation, price=None):
        return (
            update_id,
            listing_id,
            datetime(2019, 7, day),
            operation,
            None,
            None,
            price,
            None,
        )

    listings_df = make_source_df(
        spark, "listings", [(1, None, None, 1.0), (2, None, None, 1.0)]
    )
    newer_changes = [
        make_change(1, 1, 9, "delete"),
        make_change(2, 2, 9, "update", 9.0),
    ]
    older_changes = [
        make_change(3, 1, 2, "update", 2.0),
        make_change(4, 2, 2, "delete"),
        make_change(5, 3, 2, "insert", 2.0),
    ]
    for changes in (newer_changes, older_changes):
        merged_df = merge_changes(
            listings_df,
            make_source_df(spark, "listing_updates", changes),
            str(tmp_path),
        )
    assert collect_sorted_rows(merged_df, "listing_id", "price", "last_update_id") == [
        (2, 9.0, 2),
        (3, 2.0, 5),
    ]


def test_daily_totals_refresh_resumes_after_failure(spark, awkward_dir, tmp_path):
    refresh = queries.daily_item_totals_refresh
    with stopping(KeyedTable, "upsert", at_call=2):
        refresh(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        totals_df = refresh(spark, awkward_dir, str(tmp_path))
        assert_same_rows(totals_df, run_sql(awkward_dir, load_reference_sql(refresh)))


def test_daily_totals_include_late_purchases_and_ignore_replayed_batches(
    spark, tmp_path
):
    totals = DailyItemTotals(spark, str(tmp_path))
    first_batch = [purchase(1, user_id=1), purchase(2, user_id=2)]
    late_batch = [purchase(3, user_id=1), purchase(4, user_id=3, amount="0")]
    for batch in (first_batch, late_batch, late_batch, first_batch):
        totals.apply(make_source_df(spark, "purchases", batch))
    assert collect_sorted_rows(totals.read()) == [(date(2024, 1, 1), 1, 4, 1, 30, 2)]


def test_batches_with_interleaved_ids_match_full_refresh(spark, awkward_dir, tmp_path):
    purchases_df = read_table(spark, awkward_dir, "purchases")
    totals = DailyItemTotals(spark, str(tmp_path))
    for batch_filter in ("txn_id % 3 != 0", "txn_id % 3 != 1", "txn_id % 3 != 1"):
        totals.apply(purchases_df.filter(batch_filter))
    expected = run_sql(
        awkward_dir, load_reference_sql(queries.daily_item_totals_refresh)
    )
    assert_same_rows(totals.read(), expected)
    assert StoredTable(spark, f"{tmp_path}/totals").batches() == [0, 1]


def test_ledger_file_count_is_capped_to_preserve_filename_order(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_ORDERED_FILES", 3)
    assert len(queries.purchase_ledger_export(spark, small_dir).inputFiles()) == 3


def test_ledger_files_are_globally_sorted_by_line_number(
    spark, small_dir, awkward_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        queries.purchase_ledger_export(spark, small_dir, str(tmp_path))
        ledger_df = queries.purchase_ledger_export(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        ledger_df,
        run_sql(awkward_dir, load_reference_sql(queries.purchase_ledger_export)),
    )
    [export_dir] = StoredTable(spark, str(tmp_path)).folders()
    files = sorted(Path(export_dir).glob("*.parquet"))
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, ledger_df.agg(count("*")).first()[0] + 1))


def test_ledger_export_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ledger_df = queries.purchase_ledger_export(spark, awkward_dir, str(tmp_path))
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_on_disk == ledger_df.count()
