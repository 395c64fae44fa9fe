"""Bucketed, sorted and partitioned tables, and their catalog registration.

Spark reads bucketing metadata only from the catalog, which may not persist across sessions. Each
table version therefore stores its layout in a manifest next to its data files, and is registered
in the catalog on first read. All catalog tables are external, so replacing or dropping one never
deletes files. Unchanged year partitions are not rewritten; they point to the files of an earlier
version.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, xxhash64

from marketlens.sources.files import exists, qualified, read_text, write_text
from marketlens.sources.stored import MANIFEST_FILE, Commit, StoredTable

# The catalog schema in which table versions are registered.
VERSIONS_SCHEMA = "marketlens_versions"

_MANIFEST_FILE = "_arrangement"
_DEFINITION_PROPERTY = "marketlens.definition"
# Spark's partition name for null values.
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PublishError(RuntimeError):
    """Raised when publishing would destroy a table or view that this library did not create."""


@dataclass(frozen=True)
class Layout:
    """A physical layout: partitioned by the year of `date`, then bucketed and sorted by `key`.

    Two tables with the same number of `buckets` can be joined on their keys without a shuffle.
    """

    key: str | None = None
    buckets: int = 1
    date: str | None = None

    def definition(self, columns_ddl: str) -> str:
        """Return the CREATE TABLE clauses that declare this layout for `columns_ddl`."""
        clauses = [f"({columns_ddl}) USING parquet"]
        if self.date:
            clauses.append(f"PARTITIONED BY ({year_column_name(self.date)} int)")
        if self.key:
            clauses.append(f"CLUSTERED BY ({self.key}) SORTED BY ({self.key})")
            clauses.append(f"INTO {self.buckets} BUCKETS")
        return " ".join(clauses)


DEFAULT_LAYOUT = Layout()


class _YearPartition(NamedTuple):
    """A year partition's content digest, and the version whose folder contains its files."""

    digest: str
    version: str


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata stored next to the data files of a table version."""

    layout: Layout
    columns: str
    years: dict[str, _YearPartition] = field(default_factory=dict)

    @property
    def definition(self) -> str:
        return self.layout.definition(self.columns)


def year_column_name(date_column: str) -> str:
    """Return the year partition column name, e.g. `published_year` for `published_on`."""
    return f"{date_column.rpartition('_')[0] or date_column}_year"


def compute_year_digests(df: DataFrame, date_column: str | None) -> dict[str, str]:
    """Return a content digest per year of `date_column`, or a single digest if it is None.

    A digest combines the row count and the sum of the 64-bit row hashes, so it is independent of
    row order and file layout but sensitive to duplicates. Each task shuffles one row per year.
    """
    # xxhash64 skips nulls, so add null flags to detect a value that shifts to an adjacent column.
    hash_inputs = (
        expr for name in df.columns for expr in (df[name].isNull(), df[name])
    )
    digest = concat_ws(
        ":", count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
    )
    return dict(df.groupBy(_year_partition_value(date_column)).agg(digest).collect())


class ManagedLayoutTable(StoredTable):
    """A full-snapshot table, written with `layout` and read with its version's stored layout."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT
    ) -> None:
        super().__init__(spark, qualified(spark, folder))
        self._layout = layout

    def read(self) -> DataFrame:
        """Read the current version, including its partition column if it has one."""
        folder = self._last_commit().folder
        if exists(self._spark, f"{folder}/{MANIFEST_FILE}"):
            raise ValueError(
                f"{self._folder} takes upserts, and must be read as a KeyedTable"
            )
        if not exists(self._spark, f"{folder}/{_MANIFEST_FILE}"):
            return super().read()
        table_name = _version_table_name(folder)
        if not self._spark.catalog.tableExists(table_name):
            self._enter(table_name, folder, replace=False)
        return self._spark.table(table_name)

    def refresh(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, rewriting only the changed year partitions.

        Change detection scans `df` once. Rows with a null date form one extra partition, and a
        table without a date column counts as a single partition. If nothing changed, the current
        version is kept. The table is fully rewritten if it uses the default layout, or if the
        layout or schema differs from the stored one.
        """
        stored_years = self._comparable_years(df)
        date_column = self._layout.date
        if not stored_years:
            self.replace(df)
            return
        digests = compute_year_digests(df, date_column)
        unchanged = {
            year: part
            for year, part in stored_years.items()
            if part.digest == digests.get(year)
        }
        if not unchanged.keys() == stored_years.keys() == digests.keys():
            changed_df = df.filter(~_year_partition_value(date_column).isin(*unchanged))
            self._commit(partial(self._write_years, changed_df, unchanged))

    def folders(self) -> list[str]:
        """Return the folders used by the current version. Other data folders can be expired."""
        latest = super().folders()
        partitions = (
            part
            for folder in latest
            for part in self._arrangement(folder).years.values()
        )
        return sorted(
            {*latest, *(f"{self._folder}/{part.version}" for part in partitions)}
        )

    def stored_layout(self) -> Layout:
        """Return the current version's layout, or the default layout if nothing is committed."""
        return (
            self._arrangement(self._last_commit().folder).layout
            if self.batches()
            else DEFAULT_LAYOUT
        )

    def partition_columns(self) -> list[str]:
        """Return the partition columns of the current version."""
        date_column = self.stored_layout().date
        return [year_column_name(date_column)] if date_column else []

    def publish(self, table_name: str) -> DataFrame:
        """Point the catalog table `table_name` at the current data, schema and layout."""
        spark = self._spark
        folder = self._last_commit().folder
        require_replaceable(spark, table_name)
        manifest = self._arrangement(folder)
        if not manifest.layout.date and _get_table_definition(
            spark, table_name
        ) == _digest(manifest.definition):
            # Only the location changes, so alter it in place and keep the table available.
            spark.sql(
                f"ALTER TABLE IDENTIFIER(?) SET LOCATION {_quote_sql_string(folder)}",
                [table_name],
            )
        else:
            self._enter(table_name, folder, replace=True)
        return spark.table(table_name)

    def _comparable_years(self, df: DataFrame) -> dict[str, _YearPartition]:
        """Return the stored year partitions if their layout and schema allow reuse with `df`."""
        if self._layout == DEFAULT_LAYOUT or not self.batches():
            return {}
        manifest = self._arrangement(self._last_commit().folder)
        is_compatible = (
            manifest.layout == self._layout and manifest.columns == _columns(df)
        )
        return manifest.years if is_compatible else {}

    def _write(self, df: DataFrame, commit: Commit) -> None:
        if self._layout == DEFAULT_LAYOUT:
            super()._write(df, commit)
        else:
            self._write_years(df, {}, commit)

    def _write_years(
        self, df: DataFrame, unchanged: dict[str, _YearPartition], commit: Commit
    ) -> None:
        spark = self._spark
        layout = self._layout
        table_name = _version_table_name(commit.folder)
        year_columns = (
            {year_column_name(layout.date): F.year(layout.date)} if layout.date else {}
        )
        # Rebalancing uses the bucketing hash, so each bucket gets one file per year unless it is
        # oversized.
        hint_args = [layout.buckets, layout.key] if layout.key else year_columns
        writer = (
            df.withColumns(year_columns)
            .hint("rebalance", *hint_args)
            .write.partitionBy(*year_columns)
        )
        if layout.key:
            writer = writer.bucketBy(layout.buckets, layout.key).sortBy(layout.key)
        _create_schema(spark, VERSIONS_SCHEMA)
        writer.saveAsTable(table_name, "parquet", path=commit.folder)

        # Compute digests from the written files, so they are correct even if the source changed.
        digests = compute_year_digests(
            spark.table(table_name).select(*df.columns), layout.date
        )
        version = commit.folder.rpartition("/")[2]
        written = {
            year: _YearPartition(digest, version) for year, digest in digests.items()
        }
        manifest = _VersionManifest(layout, _columns(df), unchanged | written)
        self._add_earlier_years(table_name, commit.folder, manifest)
        write_text(
            spark, f"{commit.folder}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )

    def _arrangement(self, folder: str) -> _VersionManifest:
        if not exists(self._spark, manifest_path := f"{folder}/{_MANIFEST_FILE}"):
            return _VersionManifest(
                DEFAULT_LAYOUT, _columns(self._spark.read.parquet(folder))
            )
        metadata = json.loads(read_text(self._spark, manifest_path))
        years = {
            year: _YearPartition(*values)
            for year, values in metadata.get("years", {}).items()
        }
        return _VersionManifest(
            Layout(**metadata["layout"]), metadata["columns"], years
        )

    def _add_earlier_years(
        self, table_name: str, folder: str, manifest: _VersionManifest
    ) -> None:
        """Add the partitions reused from earlier versions, outside `folder`, to `table_name`."""
        for year, partition in manifest.years.items():
            if (version_folder := f"{self._folder}/{partition.version}") != folder:
                column = year_column_name(manifest.layout.date)
                self._spark.sql(
                    f"ALTER TABLE IDENTIFIER(?) ADD PARTITION ({column} = {_quote_sql_string(year)}) "
                    f"LOCATION {_quote_sql_string(f'{version_folder}/{column}={year}')}",
                    [table_name],
                )

    def _enter(self, table_name: str, folder: str, *, replace: bool) -> None:
        """Register a version via a staging table, so readers never see only some partitions."""
        spark = self._spark
        staging_table = f"{table_name}_{uuid.uuid4().hex}"
        manifest = self._arrangement(folder)
        definition = manifest.definition
        _create_schema(spark, table_name.rpartition(".")[0])
        spark.sql(
            f"CREATE TABLE IDENTIFIER(?) {definition} LOCATION {_quote_sql_string(folder)} "
            f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_digest(definition)}')",
            [staging_table],
        )
        if manifest.layout.date:
            spark.catalog.recoverPartitions(staging_table)
            self._add_earlier_years(staging_table, folder, manifest)
        if replace:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table_name])
        try:
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
                [staging_table, table_name],
            )
        except AnalysisException:
            spark.sql("DROP TABLE IDENTIFIER(?)", [staging_table])
            # A concurrent reader may have registered the same version first.
            if replace or not spark.catalog.tableExists(table_name):
                raise


def publish(
    df: DataFrame, folder: str, schema: str, table: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write `df` under `folder` and publish it as the catalog table `schema.table`."""
    require_replaceable(df.sparkSession, f"{schema}.{table}")
    stored_table = ManagedLayoutTable(df.sparkSession, f"{folder}/{table}", layout)
    stored_table.replace(df)
    return stored_table.publish(f"{schema}.{table}")


def require_replaceable(spark: SparkSession, table_name: str) -> None:
    """Raise `PublishError` for a view, or a managed table that would lose its files if dropped."""
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise PublishError(
            f"{table_name} is a view or a managed table. Drop it, or use another schema."
        )


def _get_table_definition(spark: SparkSession, table_name: str) -> str | None:
    if not spark.catalog.tableExists(table_name):
        return None
    properties = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [table_name]).collect()
    return dict(properties).get(_DEFINITION_PROPERTY)


def _create_schema(spark: SparkSession, schema: str) -> None:
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])


def _year_partition_value(date_column: str | None) -> Column:
    """Return a row's year as it appears in its partition folder name."""
    return (
        coalesce(F.year(date_column).cast("string"), lit(_NULL_YEAR_PARTITION))
        if date_column
        else lit(_NULL_YEAR_PARTITION)
    )


def _columns(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _version_table_name(folder: str) -> str:
    return f"{VERSIONS_SCHEMA}.version_{_digest(folder)}"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:32]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
