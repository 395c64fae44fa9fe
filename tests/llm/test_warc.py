"""Tests for WARC round trips, filter pushdown and column pruning. All pages are synthetic."""

import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from marketlens.llm.queries import page_archive
from marketlens.llm.warc.pages import write_page_archive, read_page_archive
from marketlens.llm.warc.records import compress_record, read_records, serialize_record
from marketlens.llm.warc.source import read_warc, write_warc
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1\r\n" * 300_000
    htmls = [large, large, large, small, small, None, "", huge]
    url = "http://a.example/\r\nWARC-Type: x"
    archive_dir = f"{tmp_path}/an archive"
    pages = [
        *((page_id, url, html) for page_id, html in enumerate(htmls)),
        (8, None, "b"),
    ]
    write_page_archive(
        table(spark, PAGES_SCHEMA, [*pages, pages[0], (None, url, large)]), archive_dir
    )

    def make_expected_row(page_id, html, original_id=None):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
            stored_payload,
        )

    assert collect_sorted_rows(read_page_archive(spark, archive_dir).drop("url")) == [
        make_expected_row(page_id, html, 2 if page_id < 2 else None)
        for page_id, _, html in pages
    ]
    records = {
        row.headers["page-id"]: row for row in read_warc(spark, archive_dir).collect()
    }
    assert records["0"].refers_to == records["2"].record_id
    assert records["0"].target_uri == "http://a.example/%0D%0AWARC-Type: x"
    assert records["8"].target_uri.startswith("urn:uuid:")
    for file in Path(archive_dir).glob("*/*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


@pytest.fixture(scope="module")
def numbered(spark, tmp_path_factory):
    record_types = ["response", "request", "metadata"]
    uris = ["http://a/1", "https://b/2", None, "c"]
    rows = [
        (record_types[n % 3], uris[n % 4], n - 5 if n % 5 else None, b"body")
        for n in range(60)
    ]
    schema = "record_type string, target_uri string, serial_no bigint, payload binary"
    records_df = spark.createDataFrame(rows, schema)
    archive_dir = tmp_path_factory.mktemp("numbered")
    write_warc(records_df, str(archive_dir), compress=False, file_bytes=300)
    (archive_dir / "lost-attempt.warc.open").write_bytes(b"never finished")
    return records_df, str(archive_dir), schema


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('request', 'metadata') AND serial_no >= -2 AND serial_no < 40",
        "record_type = 'response' AND target_uri NOT LIKE 'https%' AND serial_no != 7",
        "target_uri IS NULL AND NOT (serial_no <=> 1)",
    ],
)
def test_header_filters_are_pushed_down_with_sql_semantics(
    spark, numbered, condition, capsys
):
    records_df, archive_dir, schema = numbered
    result_df = read_warc(spark, archive_dir, schema, condition)
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(records_df.filter(condition))
        != []
    )
    result_df.explain()
    assert "Filter " not in capsys.readouterr().out


def test_filter_does_not_leak_into_other_queries(spark, numbered):
    _, archive_dir, schema = numbered
    records_df = read_warc(spark, archive_dir, schema)
    requests_df = records_df.filter("record_type = 'request'")
    assert requests_df.count() == 20
    assert records_df.count() == 60
    assert (
        requests_df.union(records_df.filter("serial_no IS NULL"))
        .union(records_df)
        .count()
        == 92
    )


def test_small_files_are_packed_into_partitions(spark, numbered):
    _, archive_dir, schema = numbered
    file_partitions_df = read_warc(spark, archive_dir, "file string").select(
        "file", spark_partition_id()
    )
    files, partition_ids = zip(*file_partitions_df.distinct().collect())
    assert len(files) == len(set(files)) > len(set(partition_ids)) > 1


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    random_payload = random.Random(1).randbytes(200_000)
    member = compress_record(
        serialize_record([("WARC-Type", "resource")], random_payload)
    )
    # Deliberately corrupt the payload, well past the headers.
    corrupt_member = member[:50_000] + b"\xff" * 100_000 + member[150_000:]
    valid_member = compress_record(
        serialize_record([("WARC-Type", "metadata")], b"fine")
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + valid_member)
    archive_dir = str(tmp_path)
    assert collect_sorted_rows(
        read_warc(spark, archive_dir, "content_length bigint")
    ) == [(4,), (200_000,)]
    metadata_df = read_warc(spark, archive_dir, where="record_type = 'metadata'")
    assert collect_sorted_rows(metadata_df, "payload") == [(b"fine",)]
    with pytest.raises(PySparkException, match="a.warc.gz, near byte"):
        read_warc(spark, archive_dir).collect()


def test_bit_flip_in_selected_payload_fails_the_job(spark, tmp_path):
    # Random bytes are stored uncompressed, so only the checksum detects this deliberate bit flip.
    member = bytearray(
        compress_record(serialize_record([], random.Random(2).randbytes(5000)))
    )
    member[3000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(member)
    with pytest.raises(PySparkException, match="incorrect data check"):
        read_warc(spark, str(tmp_path), "payload binary").collect()


def test_overflowing_or_invalid_integers_are_null(spark, tmp_path):
    values = [-(2**31), 2**31, 2**63, "9" * 5000, "1.5", ""]
    records = (
        serialize_record([("Narrow", value), ("Wide", value)], b"") for value in values
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    actual = read_warc(spark, str(tmp_path), "narrow int, wide bigint").collect()
    assert actual == [(-(2**31), -(2**31)), (None, 2**31), *[(None, None)] * 4]


def test_bodies_are_decompressed_only_if_valid_and_within_size_limit():
    def round_trip(body):
        block = b"HTTP/1.1 200 OK\r\nContent-Encoding: deflate\r\n\r\n" + body
        member = compress_record(
            serialize_record([("Content-Type", "application/http")], block)
        )
        [payload] = (
            record.payload()
            for record in read_records(io.BufferedReader(io.BytesIO(member)))
        )
        return payload

    zlib_body = zlib.compress(b"hello")
    zlib_bomb = zlib.compress(bytes(129 << 20), 1)
    assert round_trip(zlib_body) == round_trip(zlib_body[2:-4]) == (b"hello", "whole")
    assert round_trip(gzip.compress(b"hel") + gzip.compress(b"lo")) == (
        b"hello",
        "whole",
    )
    statuses = {
        zlib_body[:-6]: "damaged",
        zlib_bomb: "oversized",
        b"never compressed": "damaged",
    }
    for body, status in {**statuses, b"": "whole"}.items():
        assert round_trip(body) == (body, status)


def test_exceeding_max_bytes_is_flagged_or_raises(spark, tmp_path):
    body = gzip.compress(bytes(5000))
    url = "http://a.example/" + "x" * (17 << 20)
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + body
    content_type_header = ("Content-Type", "application/http")
    (tmp_path / "body.warc").write_bytes(serialize_record([content_type_header], block))
    (tmp_path / "header.warc").write_bytes(
        serialize_record([("WARC-Target-URI", url)], b"")
    )

    def read_rows(name, schema, **options):
        return collect_sorted_rows(
            read_warc(spark, f"{tmp_path}/{name}.warc", schema, **options)
        )

    assert read_rows("header", "target_uri string") == [(url,)]
    flagged_rows = read_rows(
        "body", "payload binary, payload_status string", max_bytes=4999
    )
    assert flagged_rows == [(body, "oversized")]
    for name, expected_error in [
        ("body", "body is oversized"),
        ("header", "header line has more"),
    ]:
        with pytest.raises(PySparkException, match=expected_error):
            read_rows(name, "payload binary", max_bytes=4999)


def test_rerun_overwrites_archive_and_output_parses_independently(
    spark, small_dir, tmp_path
):
    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    htmls = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    for _ in range(2):
        archive_df = page_archive(spark, small_dir, str(tmp_path))
    digests = [
        (page_id, hashlib.sha1(html).hexdigest()) for page_id, html in htmls.items()
    ]
    assert collect_sorted_rows(archive_df, "page_id", "payload_digest") == sorted(
        digests
    )

    bodies, source_ids = {}, {}
    for file in max(tmp_path.iterdir()).glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            size = int(fields["Content-Length"])
            record_id = fields["WARC-Record-ID"]
            bodies[record_id], remaining = (
                remaining[:size].partition(b"\r\n\r\n")[2],
                remaining[size + 4 :],
            )
            source_ids[int(fields["Page-Id"])] = fields.get("WARC-Refers-To", record_id)
    assert {
        page_id: bodies[source_id] for page_id, source_id in source_ids.items()
    } == htmls


def test_failed_or_uncommitted_write_leaves_archive_unchanged(spark, tmp_path):
    def write_serial_numbers(serial_col, **options):
        write_warc(
            spark.range(2).select(serial_col.alias("serial_no")),
            str(tmp_path),
            **options,
        )

    def read_serial_numbers():
        return [
            n
            for (n,) in collect_sorted_rows(
                read_warc(spark, str(tmp_path), "serial_no bigint")
            )
        ]

    write_serial_numbers(col("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        write_serial_numbers(
            when(col("id") > 0, raise_error("stopped halfway")).otherwise(9),
            replace=True,
        )
    write_serial_numbers(col("id") + 10, replace=True)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert read_serial_numbers() == [0, 1]
    write_serial_numbers(col("id") + 20)
    assert read_serial_numbers() == [0, 1, 20, 21]


def test_zombie_task_output_from_aborted_write_is_ignored(spark, tmp_path):
    write_warc(spark.range(2).selectExpr("id AS serial_no"), str(tmp_path))
    # A zombie task recreates its directory, possibly after the next write reused its sequence number.
    zombie_dir = tmp_path / f"write-00000001-{'f' * 32}"
    archive = min(tmp_path.glob("*/*.warc.gz"))
    zombie_dir.mkdir()
    (zombie_dir / archive.name).write_bytes(archive.read_bytes())
    assert collect_sorted_rows(read_warc(spark, str(tmp_path), "serial_no bigint")) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_large_archive_is_split_across_tasks(spark, tmp_path, compress):
    records_df = spark.range(900, numPartitions=1).selectExpr("id AS serial_no")
    write_warc(records_df, str(tmp_path), compress=compress, split_bytes=1000)
    [file] = tmp_path.glob("*/*.warc*")
    result_df = read_warc(
        spark, str(file if compress else tmp_path), "serial_no bigint"
    )
    serial_numbers, partition_ids = zip(
        *collect_sorted_rows(result_df.select("serial_no", spark_partition_id()))
    )
    assert serial_numbers == tuple(range(900))
    assert len(set(partition_ids)) > 1


def test_reads_third_party_archives_and_decodes_bodies(spark, tmp_path):
    body = gzip.compress(b"<p>hello</p>")
    block = (
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        + b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (body[:5], len(body) - 5, body[5:])
    )
    record = (
        b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http;\r\n\tmsgtype=response"
        + b"\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    )
    (tmp_path / "plain.warc").write_bytes(record * 2)
    (tmp_path / "by-record.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    (tmp_path / "empty.warc").touch()
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "content_type", "http_status", "payload"
    )
    assert actual == [("application/http; msgtype=response", 404, b"<p>hello</p>")] * 6

    (tmp_path / "plain.warc").write_bytes(record[:-20])
    with pytest.raises(PySparkException, match="cut short"):
        read_warc(spark, f"{tmp_path}/plain.warc", "record_type string").collect()
