"""Tests for join, aggregation and window extracts against small hand-calculated examples."""

from datetime import date

import pytest

from marketlens.catalog import get_jobs
from tests.support import purchase, collect_sorted_rows, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
TABLES = {
    "listings": [
        (1, JANUARY, 31.0, 100.0),
        (2, JANUARY, None, 300.0),
        (3, FEBRUARY, 2.0, 200.0),
        (9, None, None, None),
    ],
    "units": [
        (1, 1, 1, 30.0, 1, 0, None),
        (2, 1, 1, 50.0, 2, 0, 2.5),
        (3, 1, 9, 70.0, 2, None, None),
        (4, None, 1, None, None, 1, None),
    ],
    "cities": [(1, "Alder"), (2, "Birch")],
    "settlement_types": [(1, "town")],
    "players": [(1, 1, 1), (2, 1, None), (3, None, 0)],
    "segments": [(1, "elf"), (2, "orc")],
    "shop_items": [(1, "axe"), (2, "bow"), (3, "cap")],
    "purchases": [
        purchase(1, 1, 1, "10", "2024-01-01"),
        purchase(1, 1, 1, "10", "2024-01-01"),
        purchase(2, 1, 1, "40", "2024-01-06"),
        purchase(3, 2, 1, "0", "2024-01-06"),
        purchase(4, 8, 2, "20", "2024-02-01"),
        purchase(5, None, 2, None, "2024-02-01"),
    ],
}
# Maps each job name to (columns to check, all expected rows for those columns).
EXPECTED_EXTRACTS = {
    "advertised_units": (
        "listing_id price area",
        [(1, 100, 30), (2, 300, 50), (3, 200, 70)],
    ),
    "registered_purchases": ("txn_id player_id", [(1, 1), (1, 1), (2, 1), (3, 2)]),
    "typical_layouts": (
        "city_id type_id rooms balconies",
        [(1, 1, 1, 0), (1, 1, 2, 0)],
    ),
    "located_units": ("listing_id city", [(1, "Alder"), (2, "Alder")]),
    "item_purchase_counts": ("item purchases", [("axe", 4), ("bow", 2), ("cap", 0)]),
    "segment_sizes": ("segment users", [("elf", 2), ("orc", 0)]),
    "registered_buyer_spend": ("user_id purchases spend", [(1, 3, 60)]),
    "buying_players": ("user_id", [(1,)]),
    "amount_totals": ("amount_sum amount_min amount_max amount_avg", [(80, 0, 40, 16)]),
    "city_room_areas": (
        "rooms units area_avg",
        [(None, 1, None), (1, 1, 30), (2, 2, 60)],
    ),
    "city_data_coverage": (
        "units with_balconies with_ceiling_height",
        [(1, 1, 0), (3, 2, 1)],
    ),
    "item_distinct_counts": ("item_id users transactions", [(1, 2, 3), (2, 1, 2)]),
    "monthly_closed_counts": (
        "month_start closed",
        [(None, 0), (JANUARY, 1), (FEBRUARY, 1)],
    ),
    "city_area_deviations": ("city_id area_sd", [(None, None), (1, 20)]),
    "city_area_percentiles": ("p01 p50 p99", [(None, None, None), (30, 50, 70)]),
    "monthly_median_amounts": (
        "month_start amount_median",
        [(JANUARY, 10), (FEBRUARY, 20)],
    ),
    "item_usual_amounts": ("item_id amount purchases", [(1, 10, 2), (2, 20, 1)]),
    "buyer_active_days": ("user_id", [(1,), (1,), (8,)]),
    "daily_zero_shares": ("purchases zero_share", [(2, 0), (2, 0), (2, 0.5)]),
    "city_area_variation": ("area_mean area_cv_pct", [(None, None), (50, 40)]),
    "player_segment_context": (
        "segment_users segment_flagged",
        [(1, 1), (2, 1), (2, 1)],
    ),
    "unit_area_context": (
        "listing_id city_area_avg",
        [(1, 50), (2, 50), (3, 50), (4, None)],
    ),
    "city_room_frequencies": (
        "rooms units most_units",
        [(None, 0, 0), (1, 1, 2), (2, 2, 2)],
    ),
    "item_spend_shares": ("item_id spend_share", [(1, 0.75), (2, 0.25)]),
    "listing_price_context": ("market_avg market_sd", [(200, 100)] * 4),
    "publication_day_ranks": ("listings_rank closed_rank", [(1, 1), (2, 1)]),
    "listing_price_deciles": ("listing_id decile", [(1, 1), (2, 3), (3, 2)]),
    "user_mean_gaps": ("user_id gap_days", [(1, 3), (2, None), (8, None)]),
    "monthly_turnover": ("month_start published removed", [(FEBRUARY, 1, 2)]),
}


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_extract(name):
        return collect_sorted_rows(
            get_jobs()[name](spark, data_dir), *EXPECTED_EXTRACTS[name][0].split()
        )

    return {name: pool.submit(run_extract, name) for name in EXPECTED_EXTRACTS}


@pytest.mark.parametrize("name", EXPECTED_EXTRACTS)
def test_extract_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED_EXTRACTS[name][1]
