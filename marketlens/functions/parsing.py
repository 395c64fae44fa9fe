"""Strict parsers for unvalidated strings. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from marketlens.functions.numbers import MONEY_TYPE

# Anchor with \z because $ would also accept a trailing newline.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
_EARLIEST_DATE = "1970-01-01"


def parse_amount(text: Column) -> Column:
    """Parse an amount like `-120.5`: ASCII digits, up to two decimals, optionally space-padded."""
    trimmed = trim(text)
    return when(trimmed.rlike(_AMOUNT_PATTERN), trimmed.try_cast(MONEY_TYPE))


def parse_moment(text: Column) -> Column:
    """Parse `yyyy-MM-dd` (1970 or later), optionally followed by a space or `T` and `HH:mm:ss`."""
    trimmed = trim(text)
    is_valid = trimmed.rlike(_TIMESTAMP_PATTERN) & (trimmed >= _EARLIEST_DATE)
    return when(is_valid, trimmed.try_cast("timestamp_ntz"))
