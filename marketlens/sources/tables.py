"""Source table schemas, and a common reader for all supported locations.

A job's `data_dir` is one of:

- a folder containing a Parquet file or folder named `<table>.parquet` for each table;
- the output folder of one of the library's load jobs;
- `catalog:` followed by the schemas to search, such as `catalog:adverts,game`.
"""

from collections.abc import Iterable
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.dates import in_years
from marketlens.session import run_concurrently
from marketlens.sources.files import exists
from marketlens.sources.fingerprints import mark_whole_table
from marketlens.sources.layouts import ManagedLayoutTable, year_column_name

# The first column of each table is non-null. It is also unique, except in `purchases` and
# `listing_updates`, where rows that share it are exact duplicates. All other columns are nullable,
# and foreign keys may reference rows that do not exist.
COLUMNS = {
    "listings": {
        "listing_id": "bigint",
        "published_on": "date",
        "days_listed": "double",
        "price": "double",
    },
    "units": {
        "listing_id": "bigint",
        "city_id": "bigint",
        "type_id": "bigint",
        "area": "double",
        "rooms": "int",
        "balconies": "int",
        "ceiling_height": "double",
    },
    "cities": {"city_id": "bigint", "city": "string"},
    "settlement_types": {"type_id": "bigint", "settlement_type": "string"},
    "listing_updates": {
        "update_id": "bigint",
        "listing_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "published_on": "date",
        "days_listed": "double",
        "price": "double",
        "remark": "string",
    },
    "players": {"user_id": "bigint", "segment_id": "bigint", "payer": "int"},
    "segments": {"segment_id": "bigint", "segment": "string"},
    "shop_items": {"item_id": "bigint", "item": "string"},
    "purchases": {
        "txn_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "amount": "decimal(18,2)",
        "purchased_at": "timestamp_ntz",
    },
    "purchase_feed": {
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        "txn_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "amount_text": "string",
        "time_text": "string",
    },
}

# The tables read by reports, which exclude the two change feeds.
MARKET_TABLES = ("listings", "units", "cities", "settlement_types")
GAME_TABLES = ("players", "segments", "shop_items", "purchases")
BASE_TABLES = MARKET_TABLES + GAME_TABLES

# The date column that determines a row's year, by table.
DATE_COLUMNS = {"listings": "published_on", "purchases": "purchased_at"}

_CATALOG_PREFIX = "catalog:"
# Catalog table formats whose contents are fully determined by their data files.
_FILE_FORMATS = ("parquet", "orc")


class SchemaError(ValueError):
    """Raised when an input is missing a table or a declared column."""


class _ResolvedTable(NamedTuple):
    rows: DataFrame
    place: str
    partition_columns: list[str]
    is_plain_files: bool = True


def catalog_source(*schemas: str) -> str:
    """Build a `data_dir` for the given catalog schemas, which are searched in order."""
    return _CATALOG_PREFIX + ",".join(schemas)


def is_catalog_source(data_dir: str) -> bool:
    """Return whether `data_dir` refers to catalog schemas rather than a folder."""
    return str(data_dir).startswith(_CATALOG_PREFIX)


def declared_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{table}.parquet"


def require_columns(
    df: DataFrame, location: str, table: str, columns: Iterable[str]
) -> None:
    """Raise `SchemaError` if `df`, read from `location`, is missing any `columns` of `table`."""
    if missing := [column for column in columns if column not in df.columns]:
        raise SchemaError(
            f"{location} lacks columns of table {table}: {', '.join(missing)}"
        )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    stored_as: str | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a source table, or the table named `stored_as` using the schema of `table`.

    Keys may be integers or strings, and all other columns are cast to their declared types. If
    `years` is given, tables with a date column are filtered to that range, with partition pruning
    if they are partitioned by that date's `year_column_name`. Raises `SchemaError` if a catalog
    table or a declared column is missing.
    """
    df, location, partition_columns, is_plain_files = (
        _resolve_catalog_table(spark, data_dir, stored_as or table)
        if is_catalog_source(data_dir)
        else _resolve_folder_table(spark, data_dir, table, stored_as or table)
    )
    require_columns(df, location, table, COLUMNS[table])
    columns = COLUMNS[table].items()
    typed_columns = [
        name if _is_key_column(name) else col(name).cast(dtype)
        for name, dtype in columns
    ]
    if not years or table not in DATE_COLUMNS:
        return (
            mark_whole_table(df.select(*typed_columns))
            if is_plain_files
            else df.select(*typed_columns)
        )
    date_column = DATE_COLUMNS[table]
    if year_column_name(date_column) in partition_columns:
        df = df.filter(col(year_column_name(date_column)).between(*years))
    return df.select(*typed_columns).filter(in_years(col(date_column), *years))


def read_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    years: tuple[int, int] | None = None,
) -> dict[str, DataFrame]:
    """Read several source tables into a dict keyed by table name.

    Jobs name their parameters after the tables, so the result can be unpacked with `**`.
    """
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, years=years), tables
    )


def _is_key_column(column: str) -> bool:
    return column.endswith("_id")


def _resolve_catalog_table(
    spark: SparkSession, source: str, stored_as: str
) -> _ResolvedTable:
    schemas = source.removeprefix(_CATALOG_PREFIX).split(",")
    candidate_names = (f"{schema.strip()}.{stored_as}" for schema in schemas)
    if (
        table_name := next(filter(spark.catalog.tableExists, candidate_names), None)
    ) is None:
        raise SchemaError(
            f"There is no table {stored_as} in the schemas {', '.join(schemas)}"
        )
    describe_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [table_name]
    ).collect()
    # The first section of the output lists all columns, then repeats the partition columns.
    column_names = list(takewhile(bool, (row.col_name for row in describe_rows)))
    is_plain_files = not spark.catalog.isCached(table_name) and any(
        row.col_name == "Provider" and row.data_type.lower() in _FILE_FORMATS
        for row in describe_rows
    )
    if is_plain_files:
        # Spark would otherwise reuse the file listing it cached when it first read the table.
        spark.catalog.refreshTable(table_name)
    partition_columns = [
        column for column in column_names if column_names.count(column) > 1
    ]
    return _ResolvedTable(
        spark.table(table_name), table_name, partition_columns, is_plain_files
    )


def _resolve_folder_table(
    spark: SparkSession, folder: str, table: str, stored_as: str
) -> _ResolvedTable:
    path = table_path(folder, stored_as)
    managed_path = f"{folder}/{stored_as}"
    if not exists(spark, path) and exists(spark, managed_path):
        stored_table = ManagedLayoutTable(spark, managed_path)
        return _ResolvedTable(
            stored_table.read(), managed_path, stored_table.partition_columns()
        )

    raw_df = spark.read.parquet(path)
    # The Parquet reader widens columns to the declared types where safe, and fails otherwise.
    column_types = {
        name: (
            dtype
            if _is_key_column(name) and dtype == "string"
            else COLUMNS[table][name]
        )
        for name, dtype in raw_df.dtypes
        if name in COLUMNS[table]
    }
    year_column = year_column_name(DATE_COLUMNS.get(table, ""))
    is_partitioned = year_column in raw_df.columns and all(
        f"/{year_column}=" in f for f in raw_df.inputFiles()
    )
    partition_types = {year_column: "int"} if is_partitioned else {}
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (column_types | partition_types).items()
    )
    df = spark.read.schema(schema).parquet(path) if column_types else raw_df
    return _ResolvedTable(df, path, list(partition_types))
