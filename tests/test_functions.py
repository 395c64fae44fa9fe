"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import ceil, col, floor, lit

from marketlens.functions import dates, labels, numbers, parsing
from marketlens.listings.terms import DURATION_RANGES, LONGER_DURATION_LABEL


@pytest.fixture
def evaluate(spark):
    """Apply an expression to each key of `cases`, and return the results under the same keys."""

    def evaluate_cases(expression, cases):
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = {f"argument_{i}": values for i, values in enumerate(zip(*arguments))}
        results = spark.createDataFrame(pa.table(columns)).select(
            expression(*map(col, columns))
        )
        return {case: row[0] for case, row in zip(cases, results.collect())}

    return evaluate_cases


def test_ratio_rounds_half_away_from_zero(evaluate):
    cases = {
        (57, 200): Decimal("0.29"),
        (-57, 200): Decimal("-0.29"),
        (1, 3): Decimal("0.33"),
        (284_999_999_999, 10**12): Decimal("0.28"),
        (1, 0): None,
        (None, 4): None,
    }
    assert evaluate(lambda a, b: numbers.ratio(a, b, 2), cases) == cases


def test_ratio_supports_half_even_rounding(evaluate):
    cases = {(5, 2): 2, (7, 2): 4, (-5, 2): -2, (8, 3): 3}
    assert evaluate(lambda a, b: numbers.ratio(a, b, half_even=True), cases) == cases


def test_ratio_avoids_double_rounding_for_large_totals(evaluate):
    def make_ratio_fn(half_even):
        return lambda a, b: numbers.ratio(
            a.cast(numbers.MONEY_TOTAL_TYPE), b, half_even=half_even
        )

    below = Decimal("10499999999.99")
    above = Decimal("10500000000.01")
    cases = {
        (below, 10**9): 10,
        (above, 10**9): 11,
        (-above, 10**9): -11,
        (below, -(10**9)): -10,
    }
    assert (
        evaluate(make_ratio_fn(False), cases)
        == evaluate(make_ratio_fn(True), cases)
        == cases
    )


def test_whole_quotient_truncates(evaluate):
    cases = {(7, 2): 3, (2**62 + 1, 1): 2**62 + 1, (7, 0): None}
    assert evaluate(numbers.whole_quotient, cases) == cases


def test_ceil_div(evaluate):
    cases = {0: 0, 1: 1, 10: 1, 11: 2}
    assert evaluate(lambda count: numbers.ceil_div(count, 10), cases) == cases


def test_clamp_preserves_null(evaluate):
    cases = {-1: 0, 3: 3, 9: 6, None: None}
    assert evaluate(lambda value: numbers.clamp(value, 0, 6), cases) == cases


def test_denoise_removes_floating_point_error_before_ceil(evaluate):
    cases = {(0.1 + 0.2) * 10: 3, 3.000001: 4}
    assert evaluate(lambda value: ceil(numbers.denoise(value)), cases) == cases


def test_unit_price_rounds_decimal_quotient(evaluate):
    cases = {
        (3_300_000.0, 35.2): 93_800,
        (-3_300_000.0, 35.2): -93_800,
        (3_299_999.99, 35.2): 93_700,
        (19_949.0, 1.0): 19_900,
        (19_950.0, 1.0): 20_000,
        (5.0, 0.0): None,
        (None, 30.0): None,
        (1e300, 1e-300): None,
        (1e20, 1.0): None,
    }
    assert evaluate(numbers.unit_price, cases) == cases


def test_unit_price_always_rounds_half_up(spark):
    area_hundredths = col("id") % 20_000 + 1000
    unit_price_hundreds = floor(col("id") / 20_000) * 67 + 200
    price = (unit_price_hundreds * 100 + 50) * area_hundredths / 100
    actual = numbers.unit_price(price, area_hundredths / 100)
    assert (
        spark.range(1_000_000)
        .filter(actual != (unit_price_hundreds + 1) * 100)
        .isEmpty()
    )


def test_bucket_uses_default_for_gaps_and_nulls(evaluate):
    cases = {
        -3.0: "month",
        30.0: "month",
        30.5: "longer",
        31.0: "quarter",
        90.0: "quarter",
        91.0: "half_year",
        180.0: "half_year",
        181.0: "longer",
        None: "longer",
    }
    assert (
        evaluate(
            lambda days: labels.bucket(days, DURATION_RANGES, LONGER_DURATION_LABEL),
            cases,
        )
        == cases
    )


def test_recode_returns_null_without_default(evaluate):
    cases = {1: "one", 2: None, None: None}
    assert evaluate(lambda code: labels.recode(code, {1: "one"}), cases) == cases


def test_in_years_includes_entire_end_year(evaluate):
    cases = {
        date(2014, 12, 31): False,
        date(2015, 1, 1): True,
        date(2018, 12, 31): True,
        date(2019, 1, 1): False,
    }
    assert evaluate(lambda day: dates.in_years(day, 2015, 2018), cases) == cases


def test_add_days_rounds_half_to_even(evaluate):
    cases = {
        1.7: date(2018, 2, 1),
        0.5: date(2018, 1, 30),
        2.5: date(2018, 2, 1),
        -1.5: date(2018, 1, 28),
        None: None,
    }
    assert (
        evaluate(lambda days: dates.add_days(lit(date(2018, 1, 30)), days), cases)
        == cases
    )


def test_month_names_are_full_and_unpadded(evaluate):
    cases = {date(2018, 5, 1): "May", date(2018, 9, 30): "September", None: None}
    assert evaluate(dates.month_name, cases) == cases


def test_mean_gap_days_rounds_half_up(evaluate):
    first, last = date(2024, 1, 1), date(2024, 1, 6)
    cases = {
        (first, last, 3): 3,
        (first, first, 2): 0,
        (first, first, 1): None,
        (None, None, 0): None,
    }
    assert evaluate(dates.mean_gap_days, cases) == cases


def test_time_bucket_ignores_daylight_saving_time(evaluate):
    def to_bucket(text):
        return dates.time_bucket(text.cast("timestamp_ntz"), timedelta(minutes=30))

    timestamps = [
        str(datetime(2024, 3, 10, 1, 30) + timedelta(minutes=15 * n)) for n in range(8)
    ]
    buckets = list(evaluate(to_bucket, timestamps).values())
    assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 1, 2, 2, 3, 3]


def test_parse_amount(evaluate):
    valid = {
        " 120.5 ": Decimal("120.50"),
        "-3": Decimal(-3),
        "9" * 16: Decimal("9" * 16),
    }
    # Synthetic, deliberately malformed inputs.
    invalid = [
        "1,5",
        "1e3",
        "1.234",
        ".5",
        "5.",
        "+5",
        "5\n",
        "\u00a05",
        "１２",
        "9" * 17,
        "",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.parse_amount, cases) == cases


def test_parse_moment_accepts_only_valid_timestamps(evaluate):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "1970-01-01 23:59:59": datetime(1970, 1, 1, 23, 59, 59),
    }
    # Synthetic, deliberately malformed inputs.
    invalid = [
        "2023-02-29",
        "1969-12-31",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "31.01.2025",
        "",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.parse_moment, cases) == cases
