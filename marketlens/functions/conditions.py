"""Helpers for building and combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true for empty input."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def filled(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return all_of(col(column).isNotNull() for column in columns)


def validate_range(name: str, low: float, high: float) -> None:
    """Raise `ValueError` if the bounds of an inclusive range are reversed, making it empty."""
    if not low <= high:
        raise ValueError(
            f"The range of {name} must not run backwards, as {low} to {high} does"
        )
