"""An object store as a source and sink of DataFrames, with one row per file.

Spark's file readers are a poor fit for a corpus with one file per document: they hold the whole file index on the
driver, skip empty files and names that start with "." or "_" (such as the tag ".net"), and open a file
before a join can filter it out. Its writers cannot derive a file name from a row. Here listing, reading and writing
are separate steps that run on executors, with ordinary DataFrame transformations on the keys in between.
"""

import itertools
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, get, inline, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from answermill.functions import json_text
from answermill.functions.strict_json import read_members
from answermill.layout import DOCUMENT_INDENT, QUARANTINE_ZONE
from answermill.sources.files import Entry, Files, Storage
from answermill.workspace import (
    BYTES_PER_BATCH,
    prepare_workers,
    qualify_path,
    get_storage_config,
    get_task_count,
)

Batches = Iterator[pa.RecordBatch]
ExceptionTypes = tuple[type[Exception], ...]
FilesFactory = Callable[[], Files]

# Exception types for `null_if`: missing files only, or any read failure.
NOT_FOUND_ERRORS: ExceptionTypes = (FileNotFoundError,)
READ_ERRORS: ExceptionTypes = (OSError, ValueError)

_ENTRY_SCHEMA = pa.schema(
    zip(Entry._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()])
)
_ENTRY_SPARK_SCHEMA = from_arrow_schema(_ENTRY_SCHEMA)
_METADATA_EXPRS = (
    "object_key",
    "size_bytes",
    "timestamp_micros(modified_micros) AS modified_at",
)
_ENTRIES_PER_BATCH = 10_000
_LISTING_FAN_OUT_THRESHOLD = 100

# The number of files per fetch starts small, then adapts to the observed file sizes to fill a batch.
_INITIAL_FETCH_SIZE = 16
_MAX_FETCH_SIZE = 512

# Quarantined files do not end in ".json", so that no job mistakes them for documents.
_QUARANTINE_SUFFIX = ".rejected"


def create_prefix_df(spark: SparkSession, prefixes: str | Sequence[str]) -> DataFrame:
    """Create a DataFrame with a `prefix` column from one prefix or a short list, with one partition per prefix."""
    prefix_list = [prefixes] if isinstance(prefixes, str) else list(prefixes)
    prefix = get(lit(prefix_list).cast("array<string>"), expr("int(id)"))
    return spark.range(len(prefix_list), numPartitions=len(prefix_list) or 1).select(
        prefix.alias("prefix")
    )


class ObjectStore:
    """Reads and writes files under a root folder or bucket URI, addressed by keys relative to that root.

    Buckets are accessed with the session's endpoint and credentials unless `storage` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        storage: Storage | None = None,
        layout: type[Files] = Files,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.open_files: FilesFactory = partial(
            layout, self.root, storage or get_storage_config(spark, self.root)
        )
        prepare_workers(spark)

    def list(
        self, prefixes: str | Sequence[str] | DataFrame = "", details: bool = False
    ) -> DataFrame:
        """List the `object_key` of every file under the literal prefixes, once per matching prefix.

        A DataFrame of prefixes must have a `prefix` column. `details` adds `size_bytes` and `modified_at`.
        A missing prefix returns no rows; any other storage error fails the job. The listing is recomputed
        on every action, so stage it before writing to the same folders.
        """
        if isinstance(prefixes, DataFrame):
            prefix_df = self._spread(prefixes.select("prefix"), "prefix")
        else:
            prefix_df = create_prefix_df(self.spark, prefixes)
        top_entries = prefix_df.mapInArrow(
            partial(_list_top_levels, self.open_files), _ENTRY_SPARK_SCHEMA
        )
        entries = self._spread(top_entries).mapInArrow(
            partial(_list_remaining_prefixes, self.open_files), _ENTRY_SPARK_SCHEMA
        )
        return _prevent_static_broadcast(
            self._described(entries) if details else entries.select("object_key")
        )

    def describe(self, keys: DataFrame) -> DataFrame:
        """Return `object_key`, `size_bytes` and `modified_at` for the keys that exist, without listing the store."""
        entries = keys.selectExpr(
            "object_key", "bigint(NULL)", "bigint(NULL)", "false"
        ).toDF(*Entry._fields)
        return self._described(entries)

    def _described(self, entries: DataFrame) -> DataFrame:
        metadata = self._spread(entries).mapInArrow(
            partial(_fetch_missing_metadata, self.open_files), _ENTRY_SPARK_SCHEMA
        )
        return metadata.selectExpr(*_METADATA_EXPRS)

    def fetch(
        self, keys: DataFrame, null_if: ExceptionTypes = (), spread: bool = True
    ) -> DataFrame:
        """Add each file's full text as `content` to a batch or streaming DataFrame with an `object_key`.

        A read error fails the job unless it matches `null_if` (`NOT_FOUND_ERRORS` or `READ_ERRORS`), which yields null.
        Pass `spread=False` to skip repartitioning and avoid shuffling any text columns already in the input.
        """
        schema = StructType([*keys.schema.fields, StructField("content", BinaryType())])
        files = (self._spread(keys) if spread else keys).mapInArrow(
            partial(_fetch_contents, self.open_files, null_if), schema
        )
        return _prevent_static_broadcast(files).withColumn(
            "content", expr("CAST(content AS string)")
        )

    def read(
        self,
        prefixes: str | Sequence[str] | DataFrame = "",
        where: Column | None = None,
    ) -> DataFrame:
        """List and fetch the files under the prefixes. Files whose key does not match `where` are never opened."""
        keys = self.list(prefixes)
        return self.fetch(keys if where is None else keys.where(where))

    def absent(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return the rows whose key is not in the store. Per-key checks are faster than a listing for few keys."""
        return self._spread(df, key_column).mapInArrow(
            partial(_filter_missing_keys, self.open_files, key_column), df.schema
        )

    def write(self, files: DataFrame, writer: str = "other") -> int:
        """Write each row's `content` to its `object_key`, and return the number of files written.

        Existing files are overwritten and nothing is deleted, so tasks and jobs are safe to retry.
        A duplicate key, or one that escapes the root, fails the job. `writer` identifies the job in an inventory.
        """
        return self._put(
            files.selectExpr("object_key", "CAST(content AS binary) AS value"),
            None,
            writer,
        )

    def write_documents(
        self,
        df: DataFrame,
        key: Column,
        document: Column,
        writer: str = "other",
        indent: int = DOCUMENT_INDENT,
    ) -> int:
        """Like `write`, but serialize each row's `document` struct to a JSON file, including null fields."""
        values = df.select(key.alias("object_key"), document.alias("value"))
        # Cast strings to binary, because pages can contain lone surrogates, which are invalid in Arrow strings.
        fields = [
            (field.name, field.dataType) for field in values.schema["value"].dataType
        ]
        binary_fields = [
            StructField(name, BinaryType() if dtype == StringType() else dtype)
            for name, dtype in fields
        ]
        return self._put(
            values.withColumn("value", col("value").cast(StructType(binary_fields))),
            indent,
            writer,
        )

    def note_written(self, keys: DataFrame, writer: str) -> None:
        """Record files that tasks wrote directly. This is a no-op for a store without an inventory."""

    def quarantine(self, rejects: DataFrame) -> int:
        """Write rejected rows (`object_key`, `reason`, `content`) to quarantine/KEY.rejected."""
        key = concat(lit(QUARANTINE_ZONE), "object_key", lit(_QUARANTINE_SUFFIX))
        record = expr("struct(object_key, reason, make_valid_utf8(content) AS content)")
        return self.write_documents(rejects, key, record, "quarantine")

    def read_quarantine(self) -> DataFrame:
        """Read the latest rejection record of every file that was ever quarantined."""
        records = read_members(
            "content", "object_key string, reason string, content string"
        )
        return self.read(QUARANTINE_ZONE).select(inline(array(records)))

    def _put(self, values: DataFrame, indent: int | None, writer: str) -> int:
        # Sorting makes duplicate keys adjacent; sorting by hash first reduces folder contention between tasks.
        sorted_values = self._spread(values).sortWithinPartitions(
            xxhash64("object_key"), "object_key"
        )
        written_files = sorted_values.mapInArrow(
            partial(_put, self.open_files, indent), _ENTRY_SPARK_SCHEMA
        )
        return self._run_write(written_files.selectExpr(*_METADATA_EXPRS), writer)

    def _run_write(self, written_files: DataFrame, writer: str) -> int:
        return written_files.count()

    def _spread(self, df: DataFrame, key_column: str = "object_key") -> DataFrame:
        return df.repartition(get_task_count(self.spark), xxhash64(key_column))


def _prevent_static_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting `df` before runtime size statistics are available.

    The planner estimates a listing's size from its few prefixes, and file contents from their keys. A union with an
    empty RDD adds no rows or tasks, but the RDD's size is unknown to the planner, so the union's size is too.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def _iter_entry_batches(entries: Iterator[tuple]) -> Batches:
    while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _list_top_levels(open_files: FilesFactory, batches: Batches) -> Batches:
    """List the top folder levels of each prefix, leaving deeper levels to `_list_remaining_prefixes`."""
    files = open_files()
    for batch in batches:
        for prefix in batch["prefix"].to_pylist():
            yield from _iter_entry_batches(
                files.walk(prefix, _LISTING_FAN_OUT_THRESHOLD)
            )


def _list_remaining_prefixes(open_files: FilesFactory, batches: Batches) -> Batches:
    files = open_files()
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_prefix"])).cast(_ENTRY_SCHEMA)
        prefixes = batch["object_key"].filter(batch["is_prefix"]).to_pylist()
        yield from _iter_entry_batches(
            entry for prefix in prefixes for entry in files.walk(prefix)
        )


def _fetch_missing_metadata(open_files: FilesFactory, batches: Batches) -> Batches:
    """Fetch the size and modification time of entries that lack them, dropping those that no longer exist."""
    files = open_files()
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_ENTRY_SCHEMA)
        keys_to_stat = (
            batch["object_key"].filter(batch["size_bytes"].is_null()).to_pylist()
        )
        yield from _iter_entry_batches(
            entry
            for entry in files.each(files.describe, keys_to_stat)
            if entry.size_bytes is not None
        )


def _fetch_contents(
    open_files: FilesFactory, null_if: ExceptionTypes, batches: Batches
) -> Batches:
    files = open_files()
    fetch_size = _INITIAL_FETCH_SIZE
    for batch in batches:
        while batch.num_rows:
            contents = _fetch_until_batch_full(
                files, batch["object_key"][:fetch_size].to_pylist(), null_if
            )
            total_bytes = sum(map(len, filter(None, contents))) or 1
            fetch_size = max(
                1, min(_MAX_FETCH_SIZE, BYTES_PER_BATCH * len(contents) // total_bytes)
            )
            for column in _to_binary_arrays(contents):
                chunk = batch[: len(column)]
                batch = batch[len(column) :]
                yield chunk.append_column("content", column)


def _to_binary_arrays(contents: Sequence[bytes | None]) -> Iterator[pa.Array]:
    """Yield Arrow binary arrays in order. A large file (e.g. a whole tag in one page) gets its own zero-copy array."""
    for is_large, group in itertools.groupby(
        contents, lambda data: len(data or b"") >= BYTES_PER_BATCH
    ):
        if is_large:
            for data in group:
                offsets = pa.array([0, len(data)], pa.int32()).buffers()[1]
                yield pa.Array.from_buffers(
                    pa.binary(), 1, [None, offsets, pa.py_buffer(data)]
                )
        else:
            yield pa.array(list(group), pa.binary())


def _fetch_until_batch_full(
    files: Files, keys: Sequence[str], null_if: ExceptionTypes
) -> list[bytes | None]:
    """Fetch files in order, stopping at `BYTES_PER_BATCH` because small files may be followed by large ones."""
    bytes_fetched, lock = 0, threading.Lock()

    def fetch_file(key: str) -> bytes | None:
        nonlocal bytes_fetched
        try:
            data = files.get(key)
        except null_if:
            return None
        with lock:
            bytes_fetched += len(data)
        return data

    return files.each(
        fetch_file, itertools.takewhile(lambda _: bytes_fetched < BYTES_PER_BATCH, keys)
    )


def _filter_missing_keys(
    open_files: FilesFactory, key_column: str, batches: Batches
) -> Batches:
    files = open_files()
    for batch in batches:
        exists_mask = files.each(files.exists, batch[key_column].to_pylist())
        yield batch.filter(pa.array([not exists for exists in exists_mask], pa.bool_()))


def _put(open_files: FilesFactory, indent: int | None, batches: Batches) -> Batches:
    """Write each value as raw bytes, or as JSON if `indent` is set, and yield an entry for each file."""
    files = open_files()

    def write_file(row: tuple[str, memoryview | dict]) -> Entry:
        key, value = row
        data = value if indent is None else json_text.encode_to_bytes(value, indent)
        files.put(key, data)
        return Entry(key, len(data), time.time_ns() // 1000)

    previous_key = None
    for batch in batches:
        keys = batch["object_key"].to_pylist()
        for key in keys:
            if key is None or key == previous_key:
                raise ValueError(f"each file needs a key of its own, but got {key!r}")
            previous_key = key
        # Write bytes directly from the Arrow buffer without copying, and convert records to Python objects lazily.
        values = (
            memoryview(scalar.as_buffer()) if indent is None else scalar.as_py()
            for scalar in batch["value"]
        )
        yield from _iter_entry_batches(iter(files.each(write_file, zip(keys, values))))
