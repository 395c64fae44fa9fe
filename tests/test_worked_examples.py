"""End-to-end job tests with default thresholds and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from marketlens.catalog import get_jobs
from marketlens.listings.sample import SampleRules
from tests.support import purchase, collect_sorted_rows, write_tables

# Maps each example name to (job, input tables, sorted expected rows, job options).
EXAMPLES = {}

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
PREVIOUS_FEB = date(2023, 2, 1)


def example(name, tables, expected, **options):
    EXAMPLES[name] = (get_jobs()[name.partition(":")[0]], tables, expected, options)


def make_market_tables(*listings, ceiling=None):
    """Build tables for 1 square metre units in one outlying town from (date, days listed, price).

    An extra, unlisted unit is the largest, so outlier trimming removes it instead of the others.
    """
    units = [
        (listing_id, 1, 1, 1.0, 1, None, ceiling)
        for listing_id in range(1, len(listings) + 1)
    ]
    return {
        "listings": [
            (listing_id, *listing) for listing_id, listing in enumerate(listings, 1)
        ],
        "units": [*units, (0, 1, 1, 99.0, 9, None, None)],
        "cities": [(1, "Alder")],
        "settlement_types": [(1, "town")],
    }


def log(*rows):
    """Build a purchases table from (user ID, amount, timestamp) rows, duplicating the first."""
    purchases = [
        purchase(n, user_id, 1, amount, at)
        for n, (user_id, amount, at) in enumerate(rows)
    ]
    return {"purchases": [purchases[0], *purchases]}


def change(update_id, listing_id, month, price, operation="update"):
    return (
        update_id,
        listing_id,
        datetime(2024, month, 5),
        operation,
        None,
        None,
        price,
        None,
    )


LISTING_UPDATE_TABLES = {
    "listings": [(1, None, None, 100.0), (2, None, None, 50.0)],
    "listing_updates": [
        change(1, 1, 1, 100.0),
        change(2, 1, 2, 130.0),
        *[change(3, 1, 2, 80.0)] * 2,
        change(4, 1, 3, None, "delete"),
        change(5, 1, 4, 70.0, "insert"),
    ],
}
FIFTH_OF_MONTH = {month: datetime(2024, month, 5) for month in (2, 3, 4)}
example(
    "listing_version_history",
    LISTING_UPDATE_TABLES,
    [
        (1, 1, None, FIFTH_OF_MONTH[2], None, None, 100),
        (1, 2, FIFTH_OF_MONTH[2], FIFTH_OF_MONTH[3], None, None, 80),
        (1, 3, FIFTH_OF_MONTH[4], None, None, None, 70),
        (2, 1, None, None, None, None, 50),
    ],
)
example(
    "month_end_open_listings",
    LISTING_UPDATE_TABLES,
    [
        (date(2024, 2, 29), 2, 65),
        (date(2024, 3, 31), 1, 50),
        (date(2024, 4, 30), 2, 60),
    ],
)
example(
    "listing_price_cuts",
    LISTING_UPDATE_TABLES,
    [(1, 100, 70, 2, 1, 50, FIFTH_OF_MONTH[2])],
)
example("stream_listing_state", LISTING_UPDATE_TABLES, [(None, 2, 0, 60)])
example(
    "flat_market_spells",
    make_market_tables(
        (JAN, 10.0, 100.0),
        (date(2024, 1, 21), 11.0, 99.0),
        (MAR, -39.0, 0.0),
        (None, 5.0, 500.0),
        (APR, None, 900.0),
        ceiling=2.5,
    ),
    [
        (1, 2, 100, 99, JAN, FEB, 31),
        (3, 1, None, None, MAR, None, None),
        (4, 1, 500, 500, None, None, None),
        (5, 1, 900, 900, APR, None, None),
    ],
)
example(
    "listing_survival_curve",
    make_market_tables(
        *((JAN, days, 5e4) for days in (9.2, 10.0, None, 40.0, -1.0)), (FEB, None, 5e4)
    ),
    [("outer", 10, 4, 2, 0.5), ("outer", 40, 1, 1, 0)],
)
example(
    "city_monthly_stock",
    make_market_tables(
        *((JAN, days, 1.0) for days in (30.5, 31.0, None, -1.0)), (APR, 99.0, 1.0)
    ),
    [
        (1, JAN, 3, 1, 2, 2),
        (1, FEB, 0, 1, 1, 1),
        (1, MAR, 0, 0, 1, None),
        (1, APR, 1, 0, 2, None),
    ],
)
PRICED_LISTING_TABLES = make_market_tables(
    (PREVIOUS_FEB, None, 4e4),
    (FEB, None, 5e4),
    (FEB, 3.0, 7e4),
    (FEB, 3.0, 9.0),
    (MAR, 1.0, 2e4),
)
example(
    "city_price_index",
    PRICED_LISTING_TABLES,
    [
        (1, PREVIOUS_FEB, 1, 4e4, 100, None),
        (1, FEB, 2, 6e4, 150, 1.5),
        (1, MAR, 1, 2e4, 50, None),
    ],
)
example(
    "listing_peer_prices",
    PRICED_LISTING_TABLES,
    [
        (1, 4e4, 1, 4e4, 1),
        (2, 5e4, 3, 5e4, 1),
        (3, 7e4, 3, 5e4, 1.4),
        (5, 2e4, 3, 5e4, 0.4),
    ],
)
# City 1 has 100 areas with a p99 of 99. City 2 has too few, so it uses the global p99 of 600.
example(
    "unit_trim_by_city",
    {
        "units": [
            (area, 1 + (area > 100), 1, float(area), None, None, None)
            for area in [*range(1, 101), 500, 600, 700]
        ]
    },
    [(area, 1 + (area > 100), area, None, None, None) for area in [*range(1, 99), 500]],
)
example(
    "duration_by_price_band",
    make_market_tables(
        *(
            (JAN, days, 3e4 + 1e3 * n)
            for n, days in enumerate([5.0, 45, 100, 30.5, 5, 200])
        )
    ),
    [
        ("outer", 1, 2, 30_000, 31_000, 0.5, 0.5, 0, 0, 5),
        ("outer", 2, 1, 32_000, 32_000, 0, 0, 1, 0, 100),
        ("outer", 3, 1, 33_000, 33_000, 0, 0, 0, 1, 30.5),
        ("outer", 4, 1, 34_000, 34_000, 1, 0, 0, 0, 5),
        ("outer", 5, 1, 35_000, 35_000, 0, 0, 0, 1, 200),
    ],
)
example(
    "duration_by_price_band: other classes",
    make_market_tables((JAN, 5.0, 3e4), (JAN, 8.0, 4e4)),
    [
        ("outer", 1, 1, 30_000, 30_000, 1, 0, 5),
        ("outer", 2, 1, 40_000, 40_000, 0, 1, 8),
    ],
    rules=SampleRules(durations={"week": (0, 7)}),
)
example(
    "listing_rank_correlations",
    make_market_tables(
        (JAN, 1.0, 3e4),
        (JAN, 2.0, 5e4),
        (JAN, 2.0, 4e4),
        (JAN, 3.0, 6e4),
        (JAN, None, 2e4),
    ),
    [
        ("outer", "area", "balconies", 0, None),
        ("outer", "area", "rooms", 4, None),
        ("outer", "days_listed", "area", 4, None),
        ("outer", "days_listed", "balconies", 0, None),
        ("outer", "days_listed", "rooms", 4, None),
        ("outer", "days_listed", "unit_price", 4, 3 / math.sqrt(10)),
        ("outer", "rooms", "balconies", 0, None),
        ("outer", "unit_price", "area", 4, None),
        ("outer", "unit_price", "balconies", 0, None),
        ("outer", "unit_price", "rooms", 4, None),
    ],
)
# Each pattern is (user ID, year, days between purchases, purchase count).
PURCHASE_PATTERNS = [
    (1, 2023, 3, 25),
    (2, 2023, 2, 25),
    (3, 2023, 1, 25),
    (3, 2024, 5, 25),
    (1, 2024, 1, 24),
]
example(
    "frequency_tier_moves",
    {
        "players": [(1, 1, 1), (2, 1, 0), (3, 1, 1)],
        **log(
            *(
                (user_id, "1", datetime(year, 1, 1) + timedelta(gap_days * i))
                for user_id, year, gap_days, purchase_count in PURCHASE_PATTERNS
                for i in range(purchase_count)
            )
        ),
    },
    [
        (2023, "high", "low", 1, 1),
        (2023, "low", "none", 1, 1),
        (2023, "moderate", "none", 1, 0),
    ],
)
PURCHASE_TABLES = log(
    (1, "10", "2024-01-01"),
    (1, "20", "2024-03-03"),
    (2, "5", "2024-01-09"),
    (2, "55", "2024-02-29"),
    (3, "10", "2024-03-01"),
    (3, "0", "2024-04-01"),
    (None, "99", "2024-04-01"),
)
example(
    "spend_concentration",
    PURCHASE_TABLES,
    [(2024, 3, 100, 0.6, 0.6, (2 * 60 - 2 * 10) / 300)],
)
example(
    "buyer_cohort_retention",
    PURCHASE_TABLES,
    [
        (JAN, 0, 2, 2, 1, 15, 15),
        (JAN, 1, 2, 1, 0.5, 55, 70),
        (JAN, 2, 2, 1, 0.5, 20, 90),
        (MAR, 0, 1, 1, 1, 10, 10),
    ],
)
example(
    "buyer_rfm_scores",
    PURCHASE_TABLES,
    [(1, 0, 2, 30, 3, 2, 2), (2, 3, 2, 60, 1, 3, 3), (3, 2, 1, 10, 2, 1, 1)],
)
example(
    "monthly_spend_bridge",
    PURCHASE_TABLES,
    [
        (JAN, "new", 2, 0, 15, 15),
        (FEB, "grew", 1, 5, 55, 50),
        (FEB, "lapsed", 1, 10, 0, -10),
        (MAR, "lapsed", 1, 55, 0, -55),
        (MAR, "new", 1, 0, 10, 10),
        (MAR, "returned", 1, 0, 20, 20),
    ],
)
example(
    "daily_active_buyers",
    log((1, "10", "2024-01-01"), (2, "5", "2024-01-02"), (2, "1", "2024-01-08")),
    [
        (JAN, 10, 1, 1, 1),
        (date(2024, 1, 2), 5, 1, 2, 2),
        *((date(2024, 1, day), 0, 0, 2, 2) for day in range(3, 8)),
        (date(2024, 1, 8), 1, 1, 1, 2),
    ],
)
Z_SCORE = (0.8 - 0.2) / math.sqrt(0.5 * 0.5 * (1 / 10 + 1 / 10))
example(
    "segment_payer_test",
    {
        "segments": [(1, "Elf"), (2, "Elf")],
        "players": [
            *((n, 1 + n // 10, int(2 <= n < 12)) for n in range(21)),
            (30, 1, None),
        ],
    },
    [(1, 10, 8, 0.8, Z_SCORE, True), (2, 10, 2, 0.2, -Z_SCORE, True)],
)
SHOP_TABLES = {
    "segments": [(1, "Elf"), (2, "Orc")],
    "players": [(1, 1, 1), (2, 1, 0), (3, 1, None), (4, 1, 0), (5, 9, 0)],
    "shop_items": [(1, "Axe"), (2, None), (3, "Bow"), (4, "Cap")],
    "purchases": [
        *[purchase(1, 1, 1, "50")] * 2,
        purchase(2, 1, 2, "1"),
        purchase(3, 2, 2, "1"),
        purchase(4, 2, 3, "60"),
        purchase(5, 3, 3, "0"),
        purchase(6, 8, 7, "-1"),
        purchase(7, 8, None, None),
    ],
}
example(
    "segment_top_items",
    SHOP_TABLES,
    [
        (1, 1, 2, None, 2, 2, 0.5),
        (1, 2, 3, "Bow", 1, 60, 0.25),
        (1, 3, 1, "Axe", 1, 50, 0.25),
    ],
)
example(
    "key_integrity_audit",
    {**SHOP_TABLES, **make_market_tables((JAN, 0.0, -4.0))},
    [
        ("listings.listing_id", 1, 0, 0, 0, 1),
        ("players.segment_id", 5, 0, 1, 1, 1),
        ("purchases.item_id", 8, 1, 1, 1, 1),
        ("purchases.user_id", 8, 0, 2, 1, 2),
        ("units.city_id", 2, 0, 0, 0, 0),
        ("units.listing_id", 2, 0, 1, 1, 0),
        ("units.type_id", 2, 0, 0, 0, 0),
    ],
)
example(
    "measure_profile",
    {**SHOP_TABLES, **make_market_tables((JAN, 0.0, -4.0))},
    [
        ("listings.days_listed", 1, 0, 1, 0, 1, 0, 0, 0, None),
        ("listings.price", 1, 0, 0, 1, 1, -4, -4, -4, None),
        ("players.payer", 5, 1, 3, 0, 2, 0, 1, 0.25, 0.5),
        (
            "purchases.amount",
            8,
            1,
            1,
            1,
            5,
            -1,
            60,
            23,
            math.sqrt((8603 - 7 * 23**2) / 6),
        ),
        ("units.area", 2, 0, 0, 0, 2, 1, 99, 50, 49 * math.sqrt(2)),
        ("units.balconies", 2, 2, 0, 0, 0, None, None, None, None),
        ("units.ceiling_height", 2, 2, 0, 0, 0, None, None, None, None),
        ("units.rooms", 2, 0, 0, 0, 2, 1, 9, 5, 4 * math.sqrt(2)),
    ],
)
example(
    "stream_zero_amount_alerts",
    log(
        (1, "0", "2024-01-02 05:59"),
        (1, "0", "2024-01-02 06:00"),
        (1, None, "2024-01-02 06:00"),
    ),
    [
        (datetime(2024, 1, 1, 6), 2, 2, 1, False),
        (datetime(2024, 1, 1, 12), 4, 3, 0.75, True),
        (datetime(2024, 1, 1, 18), 4, 3, 0.75, True),
        (datetime(2024, 1, 2, 0), 4, 3, 0.75, True),
        (datetime(2024, 1, 2, 6), 2, 1, 0.5, False),
    ],
)
# The first purchase is duplicated, so the 25th paid purchase falls on January 24.
example(
    "stream_buyer_gaps",
    log(
        *((1, "1", datetime(2024, 1, day)) for day in range(1, 27)),
        (1, "0", "2024-02-11"),
        (2, "1", "2024-03-01"),
    ),
    [(1, 27, datetime(2024, 1, 24), date(2024, 2, 11), 2), (2, 1, None, MAR, None)],
)


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    def run_example(data_dir, job, tables, options):
        return collect_sorted_rows(
            job(spark, write_tables(data_dir, **tables), **options)
        )

    return {
        name: pool.submit(
            run_example, tmp_path_factory.mktemp("example"), job, tables, options
        )
        for name, (job, tables, _, options) in EXAMPLES.items()
    }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    actual = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in results[name].result()
    ]
    assert actual == EXAMPLES[name][2]
