"""Division and rounding helpers that are robust to floating-point error."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    ceil,
    col,
    lit,
    nullif,
    nullifzero,
    pmod,
    signum,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Decimal places kept in floating-point aggregates; further digits are treated as summation error.
_DENOISE_DECIMALS = 9
# Compensates for a quotient of two doubles being a few ULPs (units in the last place) too small.
_QUOTIENT_TOLERANCE_FACTOR = 1 + 1e-15


def share(part: Column, total: Column) -> Column:
    """Return `part / total` as an unrounded double, or null if `total` is 0."""
    return try_divide(part.cast("double"), total.cast("double"))


def ratio(
    numerator: Column, denominator: Column, digits: int = 0, *, half_even: bool = False
) -> Column:
    """Return the rounded decimal quotient of two counts or amounts; null on division by zero.

    Ties round away from zero unless `half_even` is set. Rounding is exact: 57/200 rounds to 0.29,
    although the nearest double is just below 0.285. To avoid the intermediate rounding of decimal
    division, the quotient is truncated to half-units of the last digit, and a signed quarter-unit
    is added if there is a remainder.
    """
    unit = Decimal(10) ** -digits
    divisor = denominator.cast("decimal(20,2)") * (unit / 2)
    remainder = try_mod(numerator, divisor)
    adjustment = (signum(remainder) * signum(divisor)).cast("tinyint")
    quarter_units = (
        try_divide(numerator - remainder, divisor).cast("decimal(28,0)") * 2
        + adjustment
    )
    units = quarter_units * Decimal("0.25")
    return (bround(units) if half_even else F.round(units)).cast("decimal(28,0)") * unit


def to_integer_ratio(fraction: float) -> tuple[int, int]:
    """Approximate a float as (numerator, denominator), so that 0.07 of 100 is exactly 7."""
    return Fraction(fraction).limit_denominator(100_000).as_integer_ratio()


def mean_ceiling(column: str) -> Column:
    """Aggregate a double column to the ceiling of its mean, summing the values as decimals.

    Falls back to floating point only for groups containing a value with over 12 integer digits.
    """
    decimal_value = col(column).try_cast("decimal(28,16)")
    count = F.count(column)
    total = ceil(F.sum(decimal_value))
    ceiling = whole_quotient(total + pmod(-total, nullifzero(count)), count)
    return when(F.count(decimal_value) == count, ceiling).otherwise(ceil(avg(column)))


def whole_quotient(numerator: Column, denominator: Column) -> Column:
    """Return the truncated integer quotient of two counts, or null if the denominator is 0."""
    return call_function("div", numerator, nullif(denominator, lit(0)))


def ceil_div(count: Column, divisor: int) -> Column:
    """Return `count / divisor` rounded up, using integer arithmetic."""
    return whole_quotient(count + (divisor - 1), lit(divisor))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def denoise(value: Column) -> Column:
    """Remove summation error from a floating-point aggregate before its final rounding.

    Otherwise a mean of exactly 100.5 could round either way, depending on the row order.
    """
    return F.round(value, _DENOISE_DECIMALS)


def coefficient_of_variation_pct(stddev: Column, mean: Column) -> Column:
    """Return the coefficient of variation in percent, to 1 decimal. Inputs have up to 2 decimals."""
    return ratio(stddev.cast("decimal(20,2)") * 100, mean, 1).cast("double")


def unit_price(price: Column, area: Column, step: int = 100) -> Column:
    """Return the price per unit area, rounded to the nearest `step`; null if area is 0 or null.

    Ties round away from zero. Inputs are treated as decimals: 3300000/35.2 is exactly 93750 and
    rounds to 93800, although the floating-point quotient is just below the midpoint.
    """
    scaled_price = try_divide(price, area) * (_QUOTIENT_TOLERANCE_FACTOR / step)
    return try_multiply(
        (scaled_price + signum(scaled_price) / 2).try_cast("bigint"), lit(step)
    )
