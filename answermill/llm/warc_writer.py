"""Write web pages as WARC records in ZIP archives (WACZ), deduplicating identical payloads."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, sha2

from answermill.llm.corpus import text_or_empty
from answermill.llm.warc_records import format_record
from answermill.operators.grouping import join_skewed
from answermill.workspace import (
    prepare_workers,
    qualify_path,
    stage,
    get_storage_config,
)

PAGE_ID_HEADER = "WARC-Page-ID"

# Names defined by the WARC and WACZ specifications.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_WARC_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_DESCRIPTION_PATH = "datapackage.json"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class PackagingOptions:
    """Options for writing WACZ archives.

    The writer rolls over to a new archive after `max_bytes` or `max_records`, which bounds a task's in-memory index.
    """

    captured_at: datetime = datetime.fromtimestamp(0, UTC)
    min_revisit_bytes: int = 100
    max_bytes: int = 1 << 30
    max_records: int = 200_000
    compression_level: int = 1


def write_archives(
    pages: DataFrame, output_dir: str, options: PackagingOptions = PackagingOptions()
) -> DataFrame:
    """Write one record per row of (`page_id`, `url`, `html`) and return the manifest: `archive` and `records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID (then URL) is
    written as a response and the others as revisits. Exact duplicates of that canonical row are also written as
    responses, with the same record ID. Null HTML becomes an empty payload, a null URL becomes a URN, a null ID is
    omitted from the headers, and other columns are ignored. Invalid UTF-8 is preserved in the HTML and replaced
    with U+FFFD in URLs.

    The manifest is written to `output_dir`/manifest, which must not exist yet. Only the archives it lists are valid
    output: a retried task writes under new names, so orphaned files from a lost executor are never read.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    storage = get_storage_config(pages.sparkSession, output_dir)
    url = make_valid_utf8("url").alias("url")
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", url, payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    canonical_page = expr(
        "min(struct(page_id IS NULL AS unnamed, page_id, url)) AS first"
    )
    groups = pages.groupBy("digest", F.length("payload").alias("size")).agg(
        canonical_page, F.count("*").alias("count")
    )
    groups = stage(groups.filter("count > 1"))
    canonical_pages = groups.filter(col("size") >= options.min_revisit_bytes).select(
        "digest", "first"
    )
    records = join_skewed(
        pages, canonical_pages, ["digest"], ["page_id", "url"], "left", sizes=groups
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for row in rows:
            archive = f"{output_dir}/pages-{uuid.uuid4().hex}.wacz"
            count = _write_package(
                *storage.resolve(archive), chain([row], rows), options
            )
            yield pa.record_batch([[archive], [count]], names=["archive", "records"])

    prepare_workers(pages.sparkSession)
    return stage(
        records.mapInArrow(write_partition, "archive string, records long"),
        f"{output_dir}/manifest",
    )


def _write_package(
    file_system: fs.FileSystem,
    path: str,
    rows: Iterator[dict],
    options: PackagingOptions,
) -> int:
    """Stream rows into one archive until it reaches a size or record limit, and return the number written."""
    file_system.create_dir(path.rpartition("/")[0])
    captured_at = options.captured_at.astimezone(UTC)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    entries = []
    offset = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(path, None, 1 << 20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for row in rows:
                headers, block = _build_page_record(row, date)
                record = format_record(headers, block, options.compression_level)
                warc.write(record)
                checksum.update(record)
                entries.append(
                    _format_index_line(headers, timestamp, offset, len(record))
                )
                offset += len(record)
                if offset >= options.max_bytes or len(entries) >= options.max_records:
                    break
        index = "".join(sorted(entries)).encode()
        zip_file.writestr(
            _INDEX_PATH, index, zipfile.ZIP_DEFLATED, options.compression_level
        )
        files = [
            (f"archive/{_WARC_NAME}", checksum, offset),
            (_INDEX_PATH, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for name, digest, size in files
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr(_DESCRIPTION_PATH, json.dumps(descriptor))
    return len(entries)


def _build_page_record(row: dict, date: str) -> tuple[dict, bytes]:
    record_id, target_uri = _record_id_and_url(row, row["digest"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(row["payload"])
    canonical_id, canonical_uri = (
        _record_id_and_url(row["first"], row["digest"])
        if row["first"]
        else (record_id, target_uri)
    )
    if canonical_id == record_id:
        return headers, http_header + row["payload"]
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": canonical_id,
        "WARC-Refers-To-Target-URI": canonical_uri,
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_header


def _record_id_and_url(page: dict, digest: str) -> tuple[str, str]:
    """Return a page's deterministic record ID, which any task can compute, and its URL escaped for use in a header."""
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, ascii((page["page_id"], page["url"], digest))
    )
    return f"<{record_uuid.urn}>", (
        quote(page["url"], safe=punctuation) if page["url"] else record_uuid.urn
    )


def _format_index_line(headers: dict, timestamp: str, offset: int, length: int) -> str:
    """Format a CDXJ index line. The key reverses the host's labels so that a site's pages sort together."""
    url = headers["WARC-Target-URI"]
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    mime = "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html"
    fields = {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": headers["WARC-Payload-Digest"],
    }
    location = {"offset": offset, "length": length, "filename": _WARC_NAME}
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(fields | location)}\n"
