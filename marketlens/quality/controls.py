"""Control totals and column profiles for reconciling stored tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and sum for each numeric column of each report."""

    def build_column_stats(report: DataFrame) -> Iterable[Column]:
        for column, dtype in report.dtypes:
            if dtype != "string":
                yield struct(
                    lit(column).alias("column_name"),
                    count("*").alias("result_rows"),
                    count(column).alias("filled"),
                    F.sum(column).cast("double").alias("total"),
                )

    return _describe(reports, "report", build_column_stats)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus total length for strings."""

    def build_column_stats(table: DataFrame) -> Iterable[Column]:
        for column, dtype in table.dtypes:
            total_length = (
                zeroifnull(F.sum(length(column))) if dtype == "string" else lit(None)
            )
            yield struct(
                lit(column).alias("column_name"),
                count("*").alias("loaded_rows"),
                (count("*") - count(column)).alias("null_values"),
                count_distinct(column).alias("distinct_values"),
                total_length.cast("bigint").alias("text_chars"),
            )

    return _describe(tables, "table_name", build_column_stats)


def _describe(
    tables: Mapping[str, DataFrame],
    label_col: str,
    build_stats: Callable[[DataFrame], Iterable[Column]],
) -> DataFrame:
    """Aggregate each table once, producing one row per struct returned by `build_stats`."""
    table_stats = (
        table.agg(array(*build_stats(table)).alias("lines")).select(
            lit(name).alias(label_col), inline("lines")
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, table_stats)
