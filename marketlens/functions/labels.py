"""Column expressions that map values to labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def case_when(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    return coalesce(
        *(when(condition, label) for condition, label in cases), lit(default)
    )


def bucket(
    value: Column, ranges: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Label `value` by the first matching inclusive range, or `default` if null or unmatched."""
    return case_when(
        ((value.between(*bounds), label) for label, bounds in ranges.items()), default
    )


def recode(
    value: Column, labels: Mapping[int | str, str], default: str | None = None
) -> Column:
    """Map `value` to its label. Nulls and unmapped values get `default`."""
    return case_when(
        ((value == code, label) for code, label in labels.items()), default
    )
