"""Read web archives packaged as ZIP files (WACZ) without extracting them.

An archive contains uncompressed members `archive/*.warc[.gz]` and usually their CDXJ indexes under `indexes/`.
Reading takes two steps. `locate_records` builds a DataFrame of byte ranges from the ZIP directories and indexes,
which can be filtered or joined. `read_records` then fetches only those ranges, so a large archive is read in
parallel and filtered-out records are never read. Corrupt data raises an error that names the archive.
"""

import json
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from answermill.llm.warc_records import parse_record, walk_gzipped, walk_plain
from answermill.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    Member,
    iter_member_chunks,
    iter_member_lines,
    read_members,
)
from answermill.operators.grouping import join_skewed
from answermill.sources.files import Storage
from answermill.workspace import ship_package, stage, get_storage_config, get_task_count

_MEMBERS_SCHEMA = "archive string, name string, method int, data_offset long, stored_bytes long, size_bytes long, crc32 long"
_RANGES_SCHEMA = "archive string, member string, offset long, length long, url string, captured string, mime string"
_RECORDS_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, refers_to_id string, "
    "headers map<string, string>, payload binary"
)
_INDEX_NAME_RE = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_WARC_SUFFIXES = (".warc", ".warc.gz")

# Records that start in the same offset bucket of this size go to one task, and adjacent ones share a read request.
STRETCH_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096


def list_members(archives: DataFrame) -> DataFrame:
    """List the ZIP members of each path in the `archive` column. Null and duplicate paths are ignored."""
    return _flat_map_archives(
        _distinct_archives(archives), read_members, _MEMBERS_SCHEMA
    )


def locate_records(archives: DataFrame, use_indexes: bool = True) -> DataFrame:
    """Return one row per index entry: `archive`, `member`, the record's `offset` in the archive, `length`, `url`, ...

    If an archive has no index, or `use_indexes` is false, its WARC members are scanned instead. A scan finds every
    record, including the requests that indexes often omit, but leaves `mime` null. Each index or WARC member is
    processed by a single task.
    """
    return _flat_map_archives(
        _flat_map_archives(
            _distinct_archives(archives),
            partial(_find_range_sources, use_indexes=use_indexes),
            _MEMBERS_SCHEMA,
        ),
        _read_ranges,
        _RANGES_SCHEMA,
    )


def _find_range_sources(file: pa.NativeFile, use_indexes: bool) -> list[Member]:
    """Return the members to read record ranges from: the indexes if enabled and present, otherwise the WARC files."""
    members = read_members(file)
    indexes = [
        member
        for member in members
        if use_indexes and _INDEX_NAME_RE.fullmatch(member.name)
    ]
    return indexes or [
        member for member in members if member.name.endswith(_WARC_SUFFIXES)
    ]


def _read_ranges(file: pa.NativeFile, *fields: object) -> Iterator[tuple]:
    member = Member(*fields)
    return (
        _scan_warc_ranges(file, member)
        if member.name.endswith(_WARC_SUFFIXES)
        else _read_index_ranges(file, member)
    )


def _read_index_ranges(file: pa.NativeFile, index: Member) -> Iterator[tuple]:
    members = read_members(file)
    warcs = {
        member.name.removeprefix("archive/"): member
        for member in members
        if member.name.endswith(_WARC_SUFFIXES)
    }
    for line in iter_member_lines(file, index):
        if not line.strip() or line.startswith(b"!"):
            continue
        _, timestamp, fields = line.decode().split(" ", 2)
        entry = json.loads(fields)
        warc = warcs.get(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
        if (
            warc is None
            or warc.method != STORED
            or not 0 <= offset < offset + length <= warc.stored_bytes
        ):
            raise CorruptArchiveError(
                f"{index.name} points outside the stored members, at {entry['filename']}"
            )
        yield warc.name, warc.data_offset + offset, length, entry.get(
            "url"
        ), timestamp, entry.get("mime")


def _scan_warc_ranges(file: pa.NativeFile, warc: Member) -> Iterator[tuple]:
    if warc.method != STORED:
        raise CorruptArchiveError(
            f"{warc.name} is compressed as a whole, so no index of byte ranges can be made for it"
        )
    scan_records = walk_gzipped if warc.name.endswith(".gz") else walk_plain
    for offset, length, headers in scan_records(iter_member_chunks(file, warc)):
        timestamp = (
            re.sub(r"\D", "", headers.get("warc-date", "").partition(".")[0]) or None
        )
        yield warc.name, warc.data_offset + offset, length, headers.get(
            "warc-target-uri"
        ), timestamp, None


def _distinct_archives(archives: DataFrame) -> DataFrame:
    return archives.select("archive").dropna().distinct()


def _flat_map_archives(
    df: DataFrame, read_rows: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Open the archive in each row's first column and pass it to `read_rows` with the remaining column values."""
    row_type = to_arrow_type(StructType.fromDDL(schema))
    storage = get_storage_config(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive, *args in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with _open_archive(archive, storage) as file:
                rows = ((archive, *row) for row in read_rows(file, *args))
                while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(batch_rows, row_type)
                    )

    ship_package(df.sparkSession)
    return df.repartition(get_task_count(df.sparkSession)).mapInArrow(
        process_partition, schema
    )


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the record at each byte range: its type, ID, URL, referenced ID, all WARC `headers`, and `payload`."""
    row_type = to_arrow_type(StructType.fromDDL(_RECORDS_SCHEMA))
    storage = get_storage_config(ranges.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for archive, locations in groupby(rows, key=lambda row: row[0]):
            with _open_archive(archive, storage) as file:
                for run in _group_adjacent_ranges(
                    location[1:] for location in locations
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(_read_adjacent_records(archive, file, run), row_type)
                    )

    ship_package(ranges.sparkSession)
    num_partitions = get_task_count(ranges.sparkSession)
    offset_bucket = expr(f"offset DIV {STRETCH_BYTES}")
    partitioned = ranges.select("archive", "offset", "length").repartition(
        num_partitions, "archive", offset_bucket
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def _group_adjacent_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    run = []
    for offset, length in ranges:
        if run and (offset != sum(run[-1]) or offset - run[0][0] >= STRETCH_BYTES):
            yield run
            run = []
        run.append((offset, length))
    yield run


def _read_adjacent_records(
    archive: str, file: pa.NativeFile, run: list[tuple[int, int]]
) -> list[tuple]:
    start, records = run[0][0], []
    data = file.read_at(sum(run[-1]) - start, start)
    for offset, length in run:
        headers, payload = parse_record(data[offset - start : offset - start + length])
        header_values = map(
            headers.get,
            ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"),
        )
        records.append(
            (archive, offset, *header_values, list(headers.items()), payload)
        )
    return records


@contextmanager
def _open_archive(archive: str, storage: Storage) -> Iterator[pa.NativeFile]:
    file_system, path = storage.resolve(archive)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, struct.error, zlib.error) as error:
        raise CorruptArchiveError(f"{archive}: {error}") from error


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with the `columns` of the record each revisit refers to, or null if it is missing.

    Drop unneeded columns before calling this, because the records are materialized for the join.
    """
    records = stage(records)
    ref_counts = stage(records.groupBy("refers_to_id").count().dropna())
    originals = records.select(
        col("record_id").alias("refers_to_id"), F.struct(*columns).alias("original")
    )
    originals = originals.join(ref_counts, "refers_to_id", "left_semi").dropDuplicates(
        ["refers_to_id"]
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_skewed(
        records.where(is_revisit),
        originals,
        ["refers_to_id"],
        ["record_id"],
        "left",
        ref_counts,
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
