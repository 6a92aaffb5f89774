"""Parquet tables that persist job state between runs."""

import json
import operator
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, nvl, when, width_bucket
from pyspark.sql.types import StructType

from answermill.operators.grouping import keep_max_per_key
from answermill.workspace import open_files, qualify_path

_POINTER_FILE = "_current.json"

# Spark's directory name for a null partition value, and a value length that is safe on any file system.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PARTITION_VALUE_LENGTH = 80

# Maximum number of ranges in a pushed-down id filter.
_MAX_ID_RANGES = 64

# A page is the smallest unit Parquet can skip or read. These tables only grow, so they also use strong compression.
_SMALL_PAGE_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "compression": "zstd",
}


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions of a plain Parquet table that are present in `df`.

    The rebalance hint coalesces a small partition into one file and splits a large one across many tasks.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def encode_partition_tags(df: DataFrame) -> DataFrame:
    """Hash any `tag` that cannot round-trip as a partition directory name, keeping the original in `odd_tag`."""
    is_unsafe = expr(
        f"tag IN ('', '{_NULL_PARTITION}') OR length(url_encode(tag)) > {_MAX_PARTITION_VALUE_LENGTH}"
    )
    return df.withColumn("odd_tag", when(is_unsafe, col("tag"))).withColumn(
        "tag", nvl(md5("odd_tag"), "tag")
    )


def decode_partition_tags(df: DataFrame) -> DataFrame:
    """Reverse `encode_partition_tags`. For partition pruning, filter by tag before calling this."""
    return df.withColumn("tag", nvl("odd_tag", "tag")).drop("odd_tag")


def build_id_range_filter(df: DataFrame, id_column: str) -> Column:
    """Build a predicate that covers all ids in `df` with a few ranges Parquet can check against its statistics."""
    min_id, max_id = (
        df.select(agg_fn(id_column)).scalar() for agg_fn in (F.min, F.max)
    )
    bucketed = df.select(
        id_column,
        width_bucket(id_column, min_id, max_id, _MAX_ID_RANGES - 1).alias("part"),
    )
    ranges = bucketed.groupBy("part").agg(F.min(id_column), F.max(id_column)).collect()
    return reduce(
        operator.or_,
        (col(id_column).between(low, high) for _, low, high in ranges),
        lit(False),
    )


class Table:
    """A single-writer Parquet table with atomic commits.

    Each write goes to a new directory and is committed by replacing a small pointer file listing the active ones.
    An interrupted write is therefore never visible and can be retried. Nothing is deleted: unreferenced
    directories remain for in-flight readers and may be removed once those finish.

    Every `merge_after` appended directories are compacted into one, and the same applies at each higher tier. This
    keeps the directory count low and write amplification logarithmic. If `sorted_by` names an id column, rows are
    sorted by it to enable data skipping on id lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        sorted_by: str | None = None,
        merge_after: int = 8,
    ):
        self.spark = spark
        self.sorted_by = sorted_by
        self.merge_after = merge_after
        self.path = qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = open_files(spark, self.path)

    def exists(self) -> bool:
        return self._files.exists(_POINTER_FILE)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that later writes do not affect.

        If `near` is given, rows whose `sorted_by` id does not appear in it may be skipped.
        """
        df = self._scan(self._pointer()["folders"])
        return (
            df
            if near is None or not self.sorted_by
            else df.filter(build_id_range_filter(near, self.sorted_by))
        )

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._pointer()["batch_id"]

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table.

        A micro-batch replayed after a restart is not committed twice. It is still computed, because
        Spark only saves streaming state when the batch is consumed.
        """
        pointer = self._pointer()
        data_dirs = [*pointer["folders"], self._write(df)]
        append_count = pointer.get("appends", 0) + 1
        tier_writes = append_count
        while tier_writes % self.merge_after == 0 and not self.has_batch(batch_id):
            merged = self._merged(self._scan(data_dirs[-self.merge_after :]))
            merged = (
                merged.repartitionByRange(self.sorted_by)
                if self.sorted_by
                else merged.hint("rebalance")
            )
            data_dirs[-self.merge_after :] = [self._write(merged)]
            tier_writes //= self.merge_after
        self._point_to(data_dirs, append_count, batch_id)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`. A partitioned table can only be replaced, not appended to."""
        self._point_to([self._write(df, partition_by)], 0, batch_id)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        if not data_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        data_dir = f"data-{uuid.uuid4().hex}"
        df = df.select(*self.schema.names).to(self.schema)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        elif self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)
        writer = (
            df.write.options(**_SMALL_PAGE_WRITE_OPTIONS)
            if self.sorted_by
            else df.write
        )
        writer.parquet(
            f"{self.path}/{data_dir}", partitionBy=list(partition_by) or None
        )
        return data_dir

    def _pointer(self) -> dict:
        return (
            json.loads(self._files.get(_POINTER_FILE))
            if self.exists()
            else {"folders": [], "batch_id": -1}
        )

    def _point_to(
        self, data_dirs: Sequence[str], append_count: int, batch_id: int | None
    ) -> None:
        if self.has_batch(batch_id):
            return
        last_batch_id = self._pointer()["batch_id"] if batch_id is None else batch_id
        self._files.put(
            _POINTER_FILE,
            json.dumps(
                {
                    "folders": data_dirs,
                    "appends": append_count,
                    "batch_id": last_batch_id,
                }
            ).encode(),
        )


class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the highest `version` for each key.

    An upsert writes only the incoming rows, so a small batch does not rewrite a large table. `append` is `upsert`
    without the deduplication shuffle. Use it when the batch is already unique by key or the table is only read
    through `versions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        version: Sequence[str],
        sorted_by: str | None = None,
        merge_after: int = 8,
    ):
        super().__init__(spark, path, schema, sorted_by, merge_after)
        self.key, self.version = list(key), list(version)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally semi-joined to `keys` on its columns."""
        df = super().read(keys)
        if keys is not None:
            df = df.join(keys.distinct(), keys.columns, "left_semi")
        return self._merged(df) if len(self._pointer()["folders"]) > 1 else df

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Return the stored rows, including duplicates and older versions not yet removed by compaction."""
        return super().read(near)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df` into the table. Upserts are idempotent and order-independent."""
        self.append(self._merged(df.select(*self.schema.names)), batch_id)

    def _merged(self, df: DataFrame) -> DataFrame:
        return keep_max_per_key(df, self.key, self.version)
