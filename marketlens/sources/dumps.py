"""Read and write CSV dumps of the source tables, in the dialect that databases export.

Files are UTF-8 with a header and Unix line endings, and quotes inside a field are escaped by
doubling. An unquoted empty field is null, while a quoted empty field is an empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import declared_schema

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted fields may contain newlines, so files are not splittable. Cap the rows that one task reads.
_ROWS_PER_FILE = 1_000_000


def get_dump_path(dump_dir: str, table: str) -> str:
    """Return the path of a table's dump, which is a single CSV file or a directory of them."""
    return f"{dump_dir}/{table}.csv"


def write_dump(df: DataFrame, output_dir: str) -> None:
    """Write `df` as CSV files to `output_dir`, which must not already exist."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(output_dir)


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a dump with the table's declared schema.

    Actions on the result fail if the header or a value does not match the schema.
    """
    return (
        spark.read.schema(declared_schema(table))
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            # This defaults to the NUL character, which the parser would then drop from strings.
            charToEscapeQuoteEscaping='"',
            # By default Spark also reads empty strings as null. With a null sentinel that no value
            # can match, only unquoted empty fields become null.
            nullValue=uuid.uuid4().hex,
        )
        .csv(path)
    )
