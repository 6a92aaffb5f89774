import gzip
import io
import json
import time
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from answermill.llm import warc_reader
from answermill.llm.warc_records import parse_record, walk_gzipped, walk_plain
from answermill.llm.warc_writer import PackagingOptions, write_archives
from answermill.llm.zip_directory import (
    CorruptArchiveError,
    iter_member_lines,
    read_members,
)
from tests.llm.support import make_df, prose, with_clashing_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content, method in members:
            archive.writestr(name, content, method)
    return buffer.getvalue()


def record(block, content_type="text/plain"):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_index_line(filename, offset, length):
    fields = {
        "url": f"urn:{filename}:{offset}",
        "filename": filename,
        "offset": str(offset),
        "length": str(length),
    }
    return f"key 20240101000000 {json.dumps(fields)}\n".encode()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 0, 60])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = [
        ("empty", b"", zipfile.ZIP_STORED),
        ("é/stored", b"one\n" * 50 + b"two", zipfile.ZIP_STORED),
        ("short", b"x", zipfile.ZIP_STORED),
        (
            "twice.gz",
            gzip.compress(b"a\nb") + gzip.compress(b"c\n"),
            zipfile.ZIP_DEFLATED,
        ),
    ]
    data = make_zip(
        members, comment=b"PK\x05\x06 is also in this comment, which is long enough"
    )
    file = pa.BufferReader(data)
    actual = read_members(file)
    assert (b"PK\x06\x06" in data) == (zip64_from < 100)
    assert [(m.name, m.size_bytes, m.method) for m in actual] == [
        (n, len(c), m) for n, c, m in members
    ]
    assert [list(iter_member_lines(file, m)) for m in actual] == [
        [],
        [b"one"] * 50 + [b"two"],
        [b"x"],
        [b"a", b"bc"],
    ]


@pytest.mark.parametrize("keep", [slice(0), slice(-5), slice(40, None)])
def test_rejects_truncated_archive(keep):
    with pytest.raises((CorruptArchiveError, OSError)):
        read_members(
            pa.BufferReader(
                make_zip([("a", b"content" * 20, zipfile.ZIP_STORED)])[keep]
            )
        )


@pytest.mark.parametrize(
    ("body", "payload"),
    [(b"2;x\r\nab\r\n1\r\nc\r\n0\r\n\r\n", b"abc"), (b"<p>\r\n", b"<p>\r\n")],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    assert (
        parse_record(record(response, "application/http; msgtype=response"))[1]
        == payload
    )


@pytest.mark.parametrize(
    "head",
    [
        b"HTTP/1.0 200 OK\nServer: old\n\n",
        b"HTTP/1.1 200 OK\r\nServer: mixed\n\r\n",
        b"POST / HTTP/1.1\r\n\r\n",
        b"",
    ],
)
def test_payload_is_full_body_for_any_http_header_terminator(head):
    body = b"<p>one\r\n\r\n<p>two\n\n"
    assert parse_record(record(head + body, "Application/HTTP"))[1] == body


def test_unfolds_multiline_headers():
    headers, _ = parse_record(record(b"", "text/plain;\r\n\t note=a:b"))
    assert headers == {
        "warc-type": "resource",
        "content-type": "text/plain; note=a:b",
        "content-length": "0",
    }


def test_rejects_member_with_checksum_mismatch():
    # The member is corrupted on purpose.
    file = pa.BufferReader(
        make_zip([("index", b"first\nsecond\n", zipfile.ZIP_STORED)]).replace(
            b"second", b"!econd"
        )
    )
    with pytest.raises(CorruptArchiveError, match="checksum"):
        list(iter_member_lines(file, *read_members(file)))


def test_streams_highly_compressed_member_with_bounded_memory():
    file = pa.BufferReader(
        make_zip([("index", (b"x" * 999 + b"\n") * 64_000, zipfile.ZIP_DEFLATED)])
    )
    tracemalloc.start()
    line_count = sum(
        len(line) == 999 for line in iter_member_lines(file, *read_members(file))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert line_count == 64_000 and peak_bytes < 16 << 20


@pytest.mark.parametrize("chunk_size", [7, 1000, 1 << 24])
@pytest.mark.parametrize(
    ("walk", "pack"), [(walk_plain, bytes), (walk_gzipped, gzip.compress)]
)
def test_scan_finds_records_across_chunk_boundaries(walk, pack, chunk_size):
    records = [
        pack(record(block))
        for block in (b"", record(b"inner"), b"\r\n" * (1 << 20), b"last")
    ]
    data = b"".join(records)
    ranges = walk(
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    assert [data[offset : offset + length] for offset, length, _ in ranges] == records


# These files are corrupted on purpose.
@pytest.mark.parametrize(
    "data",
    [record(b"block")[:-6], record(b"block")[:20], record(b"a") + b"junk\r\n\r\n"],
)
@pytest.mark.parametrize(
    ("walk", "pack"), [(walk_plain, bytes), (walk_gzipped, gzip.compress)]
)
def test_scan_rejects_truncated_records_and_trailing_garbage(walk, pack, data):
    with pytest.raises(CorruptArchiveError):
        list(walk([pack(data)]))


def make_archive_df(spark, path, members):
    path.write_bytes(make_zip(members))
    return make_df(spark, [(str(path),), (str(path),), (None,)], "archive string")


def test_reads_only_selected_ranges_from_third_party_archive(spark, tmp_path):
    plain = record(b"plain\r\n\r\nWARC/1.0")
    gzipped = gzip.compress(record(b"packed"))
    index = [
        make_index_line("a.warc", 0, 7),
        make_index_line("a.warc", 7, len(plain)),
        make_index_line("b.warc.gz", 0, len(gzipped)),
    ]
    # The first record is corrupted on purpose.
    members = [
        ("archive/a.warc", b"garbage" + plain, zipfile.ZIP_STORED),
        (
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, [b"!meta 0 {}\n", *index])),
            zipfile.ZIP_STORED,
        ),
        ("archive/b.warc.gz", gzipped, zipfile.ZIP_STORED),
    ]
    archives_df = make_archive_df(spark, tmp_path / "crawl.wacz", members)
    assert_same_rows(
        warc_reader.list_members(archives_df).select("name"),
        [member[:1] for member in members],
    )
    ranges_df = warc_reader.locate_records(archives_df)
    valid_df = warc_reader.read_records(ranges_df.filter("url <> 'urn:a.warc:0'"))
    assert_same_rows(
        valid_df.select("payload"), [(b"plain\r\n\r\nWARC/1.0",), (b"packed",)]
    )
    with pytest.raises(PythonException, match="crawl.wacz"):
        warc_reader.read_records(ranges_df).collect()


@pytest.mark.parametrize(
    "indexes",
    [[], [("indexes/index.cdxj", make_index_line("a.warc", 0, 9), zipfile.ZIP_STORED)]],
)
def test_raises_when_records_do_not_support_range_reads(spark, tmp_path, indexes):
    archives_df = make_archive_df(
        spark,
        tmp_path / "a.wacz",
        [("archive/a.warc", record(b"x"), zipfile.ZIP_DEFLATED), *indexes],
    )
    with pytest.raises(PythonException, match="no index|outside the stored members"):
        warc_reader.locate_records(archives_df).collect()


def test_falls_back_to_scan_when_archive_has_no_index(spark, tmp_path):
    warcs = {
        "a.warc": record(b"1") + record(b"2"),
        "b/c.warc.gz": gzip.compress(record(b"3")),
        "empty.warc.gz": b"",
    }
    archives_df = make_archive_df(
        spark,
        tmp_path / "crawl.zip",
        [(*warc, zipfile.ZIP_STORED) for warc in warcs.items()],
    )
    records_df = warc_reader.read_records(warc_reader.locate_records(archives_df))
    assert_same_rows(records_df.select("payload"), [(b"1",), (b"2",), (b"3",)])


def test_pages_round_trip_through_valid_archives(spark, tmp_path):
    rows = [(n, f"https://site.example/{n}", prose(n % 7)) for n in range(30)]
    rows += [rows[0], (None, None, prose(1)), (None, None, None)]
    pages_df = with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
    archives_df = write_archives(
        pages_df, str(tmp_path / "crawl é"), PackagingOptions(max_records=4)
    )
    for archive_path, records in archives_df.collect():
        with zipfile.ZipFile(archive_path) as archive:
            assert archive.testzip() is None
            assert (
                gzip.decompress(archive.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == records
                <= 4
            )
    records = warc_reader.resolve_revisits(
        warc_reader.read_records(warc_reader.locate_records(archives_df)), ["payload"]
    )
    actual_df = records.selectExpr(
        "bigint(headers['warc-page-id'])", "string(nvl(original.payload, payload))"
    )
    assert_same_rows(actual_df, [(page_id, html or "") for page_id, _, html in rows])
    assert records.filter("record_type = 'response'").count() == 9
    assert_same_rows(
        *(
            warc_reader.locate_records(archives_df, use_index).drop("mime")
            for use_index in (False, True)
        )
    )


def test_ignores_archives_from_failed_task_attempt(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            time.sleep(1)
            raise OSError("executor lost")

    pages_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS page_id", "string(NULL) AS url", "repeat(id, 20000) AS html"
    )
    archives_df = write_archives(
        pages_df.mapInArrow(fail_once, pages_df.schema),
        str(tmp_path),
        PackagingOptions(max_records=10),
    )
    assert len(list(tmp_path.glob("*.wacz"))) > archives_df.count() == 30
    assert warc_reader.locate_records(archives_df).count() == 300


def test_splits_single_archive_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_reader, "STRETCH_BYTES", 2000)
    pages_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS page_id", "string(NULL) AS url", "string(id) AS html"
    )
    archives_df = write_archives(pages_df, str(tmp_path))
    records_df = warc_reader.read_records(warc_reader.locate_records(archives_df))
    assert (
        archives_df.count() == 1
        and records_df.select(spark_partition_id()).distinct().count() > 2
    )
