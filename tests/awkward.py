"""Small synthetic tables with many ties, nulls, duplicates, hot keys and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

# Synthetic feed strings: deliberately malformed values mixed with a few valid ones.
AMOUNT_TEXTS = [
    *("10.00", "10", " 7.5 ", "-0", "-3.25", "0000000000000012.5", "", "  ", None),
    *("1,5", "1e3", "1.234", ".5", "5.", "+5", "5\n", "\t5", "１２", "NaN", "1" * 17),
]
TIME_TEXTS = [
    *(
        "2024-03-10 02:30:00",
        "2024-02-29",
        " 2025-01-03T18:04:59 ",
        "1970-01-01",
        "9999-12-31",
    ),
    *(
        "2023-02-29",
        "1969-12-31 23:59:59",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
    ),
    *("2025-01-01 10:00", "2025-1-1", "2025-01-01t10:00:00", "2025-01-01\n", "", None),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    listings = _generate_listings(rng)
    purchases = _generate_purchases(rng)
    names = [
        "Alder",
        "Alder",
        "alder",
        "Alder ",
        None,
        None,
        "",
        "Ёлкино",
        'a "b",\nc',
        "😀",
        "ｚ",
    ]
    return {
        "listings": listings,
        "units": _generate_units(rng),
        "cities": list(enumerate(["Port Velmora", "port velmora", *names])),
        "settlement_types": list(enumerate(["town", "town", "Town", None, "village"])),
        "listing_updates": _generate_listing_updates(rng, listings),
        "players": [
            (
                user_id,
                _maybe_null(rng, rng.randrange(13)),
                _maybe_null(rng, int(rng.random() < 0.3)),
            )
            for user_id in range(75)
        ],
        "segments": list(enumerate(names)) + [(40, "Unplayed")],
        "shop_items": list(enumerate(names))
        + [(40, "Never sold"), (41, "Free"), (42, "Unpriced")],
        "purchases": purchases,
        "purchase_feed": _generate_purchase_feed(rng, purchases),
    }


def _maybe_null(rng, value, null_probability=0.05):
    return None if rng.random() < null_probability else value


def _generate_listings(rng):
    days_listed = [
        -2.5,
        -0.4,
        0.0,
        0.1,
        0.5,
        1.5,
        30.0,
        30.5,
        31.0,
        90.0,
        90.5,
        91.0,
        180.0,
        181.0,
        400.0,
    ]
    prices = [
        0.0,
        3.0e6,
        3.06e6,
        3.1e6,
        3.1212e6,
        3.3e6,
        3.3e6,
        5.0e6,
        5.2e6,
        798_000.0,
        9.9e7,
    ]

    def random_publish_date():
        year = rng.choice([2014, 2015, 2017, 2017, 2018, 2018, 2019])
        return date(year, 1, 1) + timedelta(rng.choice([0, 1, 30, 31, 60, 200, 364]))

    return [
        (
            listing_id,
            _maybe_null(rng, random_publish_date()),
            _maybe_null(rng, rng.choice(days_listed), 0.25),
            _maybe_null(rng, rng.choice(prices)),
        )
        for listing_id in range(-5, 900)
    ]


def _generate_units(rng):
    def sample_with_outliers(outliers, typical_values):
        return rng.choice(outliers if rng.random() < 0.05 else typical_values)

    areas = [35.2, 35.2, 35.2, 40.0, 40.00002, 39.99997, 41.5, 44.8, 60.0]
    return [
        (
            listing_id,
            _maybe_null(rng, rng.choice([0, rng.randrange(15)])),
            _maybe_null(rng, sample_with_outliers([2, 3, 4, 9], [0, 1])),
            _maybe_null(
                rng,
                sample_with_outliers(
                    [0.0, -35.2, 300.0, round(rng.uniform(20, 500), 2)], areas
                ),
            ),
            _maybe_null(rng, sample_with_outliers([9, 12], [0, 1, 1, 2])),
            _maybe_null(rng, sample_with_outliers([5], [0, 1, 2]), 0.4),
            _maybe_null(rng, sample_with_outliers([1.0, 27.0], [2.5, 2.5, 2.7]), 0.2),
        )
        for listing_id in range(910)
    ]


def _generate_listing_updates(rng, listings):
    rows = []
    for update_id in range(500):
        listing_id, *values = listings[
            rng.choice([7, rng.randrange(40), rng.randrange(40)])
        ]
        if rng.random() < 0.6:
            values[1:] = rng.choice([None, 5.0]), rng.choice(
                [None, 0.0, 2.9e6, 3.0e6, 3.4e6]
            )
        change_type = rng.choice(
            ["update", "update", "update", "insert", "delete", "Delete"]
        )
        changed_at = datetime(2019, 11, 3) + timedelta(minutes=20 * rng.randrange(150))
        listing_id += 900 * (rng.random() < 0.1)
        values = (
            [None] * 3 if change_type == "delete" or rng.random() < 0.03 else values
        )
        rows.append((update_id, listing_id, changed_at, change_type, *values, None))
    return rng.sample(rows + rng.sample(rows, 40), 540)


def _generate_purchases(rng):
    amounts = ["10.00", "10.00", "10.01", "2.50", "0.00", "-4.00", "0.01", "99999.99"]
    # Cover gaps of exactly 30 minutes around midnight, New Year and DST transitions.
    start_times = [
        datetime(2021, 12, 31, 22),
        datetime(2023, 11, 5),
        datetime(2024, 3, 10),
    ]

    def random_timestamp():
        days = rng.choice([0, 0, 1, 5, 29, 30, 95, 200])
        minutes = 30 * rng.randrange(8)
        microseconds = rng.choice([0, 0, 1])
        return rng.choice(start_times) + timedelta(
            days, minutes=minutes, microseconds=microseconds
        )

    def random_amount():
        return Decimal(rng.choice([*amounts, f"{rng.randrange(50_000) / 100:.2f}"]))

    rows = [
        (
            txn_id,
            _maybe_null(rng, rng.choice([3, rng.randrange(8), rng.randrange(10, 80)])),
            _maybe_null(rng, rng.choice([0, rng.randrange(14), rng.randrange(30)])),
            _maybe_null(rng, random_amount()),
            _maybe_null(rng, random_timestamp()),
        )
        for txn_id in range(3000)
    ]
    rows += [
        (3000, 1, 41, Decimal(0), start_times[0]),
        (3001, 1, 42, None, start_times[0]),
    ]
    rows += [(3100 + offset, 9, 1, Decimal(1), None) for offset in range(25)]
    rows += (
        rng.sample(rows, 100) + [(3002, 5, 2, Decimal("7.77"), start_times[1])] * 600
    )
    return rng.sample(rows, len(rows))


def _generate_purchase_feed(rng, purchases):
    rows = []
    for record_id in range(600):
        txn_id, user_id, item_id, amount, purchased_at = rng.choice(purchases[:150])
        raw_fields = [
            None if amount is None else str(amount),
            purchased_at and f"{purchased_at:%F %T}",
        ]
        if rng.random() < 0.4:
            raw_fields[0] = rng.choice(AMOUNT_TEXTS)
        if rng.random() < 0.3:
            raw_fields[1] = rng.choice(TIME_TEXTS)
        txn_id = _maybe_null(rng, txn_id + 10_000 * (rng.random() < 0.2))
        rows.append(
            (
                record_id,
                datetime(2025, 1, rng.randint(1, 3)),
                txn_id,
                user_id,
                item_id,
                *raw_fields,
            )
        )
    return rows
