"""The `warc` data source, which reads and writes archives on any file system PyArrow supports.

Each row is one record. The columns in `HEADERS` map to standard headers, and any unrecognized
column maps to the header of the same name, with underscores replaced by hyphens. Headers are
parsed and filtered first, so a record's block is read only if the record passes the filters and
the schema includes a column derived from the block.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from marketlens.llm.arrays import MAX_BATCH_BYTES, Batches, bounded_slices
from marketlens.llm.warc.folders import (
    SUFFIXES,
    ArchiveSplit,
    list_archive_splits,
    commit_write,
    new_write_uri,
    resolve_uri,
)
from marketlens.llm.warc.records import (
    MAX_BYTES,
    WHOLE,
    Record,
    WarcError,
    compress_record,
    serialize_message,
    read_records,
    serialize_record,
)
from marketlens.sources.files import resolve_hadoop_path

# Maps column names to standard WARC headers.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "content_type": "Content-Type",
}
FULL_SCHEMA = (
    f"{', '.join(f'{column} string' for column in HEADERS)}, content_length bigint, file string, "
    "headers map<string, string>, http_status int, http_headers map<string, string>, "
    "payload binary, payload_status string"
)

_NON_HEADER_COLUMNS = (
    "file",
    "headers",
    "http_status",
    "http_headers",
    "payload",
    "payload_status",
)
# A column with this prefix is read like the unprefixed one, but its filters are not pushed down.
_ESCAPE_PREFIX = "shielded_"
_FILE_BYTES = 1 << 30
_PARTITION_BYTES = 128 << 20
_SPLIT_BYTES = 32 << 20
_READ_BUFFER_BYTES = 1 << 16
_ROWS_PER_BATCH = 4096
_INTEGER_BITS = {"byte": 8, "short": 16, "integer": 32, "long": 64}
_INTEGER_PATTERN = re.compile("-?[0-9]{1,64}")
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = FULL_SCHEMA,
    where: Column | str | None = None,
    partition_bytes: int = _PARTITION_BYTES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Read the records of one archive, or of all `.warc` and `.warc.gz` files under a folder.

    Spark does not prune columns for Python data sources, so list only those you need in `schema`.
    `where` is a predicate on the header columns in `schema` and is pushed down to the reader.
    A header is null if it is missing or cannot be parsed as its column's integer type. A corrupt
    archive fails the job, as does a header line longer than `max_bytes`.

    An HTTP body that cannot be decompressed, or would exceed `max_bytes`, is returned undecoded
    with `payload_status` damaged or oversized. If `schema` lacks that column, the job fails.

    Small files are packed into partitions of up to `partition_bytes`, and large files from
    `write_warc` are split. Files from other writers are not split, since their record boundaries
    cannot be located reliably.
    """
    register(spark)
    requested_schema = StructType.fromDDL(schema)
    escaped_fields = [
        StructField(_ESCAPE_PREFIX + field.name, field.dataType)
        for field in requested_schema
    ]
    header_fields = [
        field for field in requested_schema if field.name not in _NON_HEADER_COLUMNS
    ]
    filter_fields = [] if where is None else header_fields
    options = {
        "partitionBytes": partition_bytes,
        "maxBytes": max_bytes,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = spark.read.load(
        _uri(spark, path), "warc", StructType(escaped_fields + filter_fields), **options
    )
    if where is not None:
        records = records.where(where)
    return records.select(*(field.name for field in escaped_fields)).toDF(
        *requested_schema.names
    )


def write_warc(
    records: DataFrame,
    folder: str,
    *,
    replace: bool = False,
    compress: bool = True,
    file_bytes: int = _FILE_BYTES,
    split_bytes: int = _SPLIT_BYTES,
) -> None:
    """Write `records` to `folder` in files of about `file_bytes`, visible only after the commit.

    Null headers are omitted and a null `payload` is written as empty. A record with an
    `http_status` gets an HTTP status line and its `http_headers`. Files are splittable about every
    `split_bytes`. With `replace`, earlier writes are hidden from readers but not deleted.
    """
    register(records.sparkSession)
    options = {"compress": compress, "fileBytes": file_bytes, "splitBytes": split_bytes}
    mode = "overwrite" if replace else "append"
    records.write.save(_uri(records.sparkSession, folder), "warc", mode, **options)


def register(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources.

    Spark 4.1 applies the filters last pushed down to a Python source to every scan of the same
    `load()`. Either reload for each filter, or use `read_warc`, whose result is safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves formats through the calling thread's active session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


class WarcSource(api.DataSource):
    """WARC data source. Takes `path`, `minPartitions` and the options above in camelCase."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        return WarcWriter(self.options, overwrite)


class WarcReader(api.DataSourceReader):
    """Plans evenly sized partitions and reads the records that match the pushed-down filters."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema, self._options = schema, options
        self._tests: list[tuple[str, Callable]] = []
        self._columns = [name.removeprefix(_ESCAPE_PREFIX) for name in schema.names]
        self._headers = {
            name: (_header_name(name).lower(), field.dataType)
            for name, field in zip(self._columns, schema)
            if name not in _NON_HEADER_COLUMNS
        }
        for header, data_type in self._headers.values():
            if not isinstance(data_type, StringType | IntegralType):
                raise ValueError(
                    f"The header {header} can be read only as a string or an integer"
                )

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for condition in filters:
            column, predicate = _filter_to_predicate(condition)
            if predicate and column in self._headers:
                self._tests.append((column, predicate))
            else:
                yield condition

    def partitions(self) -> list[api.InputPartition]:
        splits = list_archive_splits(self._options["path"])
        sizes = np.array([split.stop - split.start for split in splits], np.int64)
        bytes_per_partition = sizes.sum() // int(self._options.get("minPartitions", 1))
        limit = min(
            int(self._options.get("partitionBytes", _PARTITION_BYTES)),
            bytes_per_partition,
        )
        groups = [
            list(map(tuple, splits[group_slice]))
            for group_slice in bounded_slices(sizes, limit)
        ]
        return [api.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: api.InputPartition) -> Batches:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(ArchiveSplit(*split)) for split in partition.value
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= MAX_BATCH_BYTES or len(rows) == _ROWS_PER_BATCH:
                yield self._batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        columns = [[row[name] for row in rows] for name in self._columns]
        return pa.record_batch(columns, to_arrow_schema(self._schema))

    def _rows(self, split: ArchiveSplit) -> Iterator[dict]:
        file_system, _ = resolve_uri(self._options["path"])
        path = split.path
        max_bytes = int(self._options.get("maxBytes", MAX_BYTES))
        with io.BufferedReader(
            file_system.open_input_file(path), _READ_BUFFER_BYTES
        ) as file:
            try:
                for record in read_records(file, split.start, split.stop, max_bytes):
                    if all(
                        predicate(self._header(record, column))
                        for column, predicate in self._tests
                    ):
                        yield self._row(record, path)
            except (WarcError, EOFError, zlib.error) as error:
                raise WarcError(f"{path}, near byte {file.tell()}: {error}") from error

    def _row(self, record: Record, path: str) -> dict:
        row = {column: self._header(record, column) for column in self._headers}
        if "http_status" in self._columns or "http_headers" in self._columns:
            row["http_status"], row["http_headers"] = record.http()
        if "payload" in self._columns or "payload_status" in self._columns:
            row["payload"], row["payload_status"] = record.payload()
            if row["payload_status"] != WHOLE and "payload_status" not in self._columns:
                raise WarcError(
                    f"A body is {row['payload_status']}; ask for payload_status too"
                )
        return {**row, "file": path, "headers": record.headers}

    def _header(self, record: Record, column: str) -> str | int | None:
        name, data_type = self._headers[column]
        value = record.headers.get(name)
        if value is None or isinstance(data_type, StringType):
            return value
        return _parse_integer(value, _INTEGER_BITS[data_type.typeName()])


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    offsets: dict[str, list[int]]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes separate files per task attempt; only one attempt's are committed to the manifest."""

    def __init__(self, options: Mapping[str, str], replaces: bool) -> None:
        self._uri = new_write_uri(options["path"])
        self._replaces = replaces
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        self._split_bytes = int(options.get("splitBytes", _SPLIT_BYTES))

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        file_system, folder = resolve_uri(self._uri)
        file_system.create_dir(folder)
        rows = (row.as_py() for batch in iterator for row in batch.to_struct_array())
        records = map(self._serialise, rows)
        offsets_by_file = {}
        for first_record in records:
            file_name = uuid.uuid4().hex + SUFFIXES[self._compress]
            offsets = [0]
            with file_system.open_output_stream(f"{folder}/{file_name}", None) as file:
                for record in chain([first_record], records):
                    if file.tell() - offsets[-1] >= self._split_bytes:
                        offsets.append(file.tell())
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
                offsets_by_file[file_name] = [*offsets, file.tell()]
        return _WarcCommitMessage(offsets_by_file)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        offsets = dict(
            chain.from_iterable(message.offsets.items() for message in messages)
        )
        commit_write(self._uri, offsets, replaces=self._replaces)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Delete the subfolder created by this write."""
        file_system, folder = resolve_uri(self._uri)
        with suppress(OSError):
            file_system.delete_dir(folder)

    def _serialise(self, row: dict) -> bytes:
        block = row.get("payload") or b""
        if (status := row.get("http_status")) is not None:
            block = serialize_message(
                f"HTTP/1.1 {status} ", row.get("http_headers") or [], block
            )
        fields = (
            (_header_name(column), value)
            for column, value in row.items()
            if value is not None
            and column not in (*_NON_HEADER_COLUMNS, "content_length")
        )
        record = serialize_record(fields, block)
        return compress_record(record) if self._compress else record


def _header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _parse_integer(text: str, bits: int) -> int | None:
    is_valid = (
        _INTEGER_PATTERN.fullmatch(text)
        and -(1 << bits - 1) <= int(text) < 1 << bits - 1
    )
    return int(text) if is_valid else None


def _filter_to_predicate(condition: api.Filter) -> tuple[str, Callable | None]:
    """Return a filter's column and a predicate with SQL three-valued logic, if it is supported."""
    if isinstance(condition, api.Not):
        column, predicate = _filter_to_predicate(condition.child)
        return column, predicate and (
            lambda value: {True: False, False: True}.get(predicate(value))
        )
    column = condition.attribute[0]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return column, lambda value: (value is None) == isinstance(
            condition, api.IsNull
        )
    if isinstance(condition, api.EqualNullSafe):
        return column, lambda value: value == condition.value
    if compare := _COMPARISONS.get(type(condition)):
        return column, lambda value: (
            None if value is None else compare(value, condition.value)
        )
    return column, None


def _uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so all executors resolve it to the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()
