"""Helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import COLUMNS, declared_schema, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows` using a source table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in COLUMNS[table].items()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_source_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from `rows` using a source table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), declared_schema(table))


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all source tables to `folder`. Tables omitted from `rows` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), table_path(str(folder), table)
        )
    return str(folder)


def append_source_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> Path:
    """Add a Parquet file to a table's directory and return its path."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), file)
    return file


def purchase(txn_id, user_id=1, item_id=1, amount="10", at="2024-01-01 12:00") -> tuple:
    """Build a purchase row. The amount and timestamp may be strings or None."""
    purchased_at = datetime.fromisoformat(at) if isinstance(at, str) else at
    return (
        txn_id,
        user_id,
        item_id,
        None if amount is None else Decimal(amount),
        purchased_at,
    )


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    collected = [tuple(row) for row in selected_df.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = Path(table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only doubles have a tolerance."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")
    for name in double_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text, raising the length limit to avoid truncating scan metadata."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(rows.sparkSession, explain_conf), redirect_stdout(
        StringIO()
    ) as output:
        rows.explain()
    return output.getvalue()


def run_and_sum_metric(rows: DataFrame, metric_name: str) -> int:
    """Execute the DataFrame and sum a Spark SQL metric across its executed plan."""
    rows.collect()
    return sum_plan_metric(rows._jdf.queryExecution().executedPlan(), metric_name)


def sum_plan_metric(plan: JavaObject, metric_name: str) -> int:
    """Sum a Spark SQL metric across the nodes of an executed physical plan."""
    total, stack = 0, [plan]
    while stack:
        node = stack.pop()
        if node.metrics().contains(metric_name):
            total += node.metrics().apply(metric_name).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return total


def track_rows_read(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read across all jobs."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping(owner: type, method: str, at_call: int) -> Iterator[None]:
    """Simulate a killed job by injecting a failure on call number `at_call` of `method`."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) >= at_call:
            raise InterruptedError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, fail_or_delegate)
        yield
