"""Load CSV dumps into typed tables."""

import re
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_concurrently
from marketlens.sources.dumps import get_dump_path, read_dump
from marketlens.sources.stored import save
from marketlens.sources.tables import BASE_TABLES, COLUMNS

# Spark's messages for the two kinds of invalid dump, nested somewhere in a long exception chain.
_HEADER_MISMATCH_PATTERN = re.compile(
    r"CSV header does not conform|Number of column in CSV header"
)
_MALFORMED_RECORD_PATTERN = re.compile(
    r"Malformed records are detected in record parsing: (.*)"
)


class DumpError(ValueError):
    """Raised when a dump has an invalid header or a value that does not match its column type."""


def load_dump(spark: SparkSession, path: str, table: str, folder: str) -> DataFrame:
    """Overwrite the table in `folder` with a CSV dump. On `DumpError`, the table is unchanged."""
    try:
        return save(read_dump(spark, path, table), folder)
    except (Py4JJavaError, PySparkException) as error:
        message = str(error)
        if _HEADER_MISMATCH_PATTERN.search(message):
            raise DumpError(
                f"The header of {path} is not {','.join(COLUMNS[table])}"
            ) from error
        if record_match := _MALFORMED_RECORD_PATTERN.search(message):
            raise DumpError(
                f"{path} has an unreadable value in the record {record_match[1]}"
            ) from error
        raise


def load_dumps(
    spark: SparkSession,
    dump_dir: str,
    folder: str,
    tables: Collection[str] = BASE_TABLES,
) -> dict[str, DataFrame]:
    """Load each table's dump into a subfolder of `folder` and return the stored tables."""

    def load_table(table: str) -> DataFrame:
        return load_dump(
            spark, get_dump_path(dump_dir, table), table, f"{folder}/{table}"
        )

    return run_concurrently(spark, load_table, tables)
