"""Fetch Parquet rows by locator (file path and row index) without shuffling the table."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bit_or, broadcast, col, expr, md5, unhex, when
from pyspark.sql.types import StructType

from answermill.workspace import scratch, stage

LOCATOR_TYPE = "struct<file: string, row: bigint>"

# Maximum bitmasks per broadcast, unless a single file needs more. Each bitmask covers 64 consecutive rows.
MASKS_PER_PASS = 1_000_000

# A pass has only a few hundred tasks, so running one at a time would leave most of a large cluster idle.
MAX_CONCURRENT_PASSES = 4

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def locator() -> Column:
    """Return the `locator` column for a batch or streaming Parquet scan."""
    return expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
    ).alias("locator")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def fetch_rows(locators_df: DataFrame, schema: str | StructType) -> DataFrame:
    """Fetch and materialize the rows referenced by the `locator` column of `locators_df`.

    The result includes the locator and any other columns of `locators_df`, which must be boolean.

    Only files containing a requested row are opened; their paths are collected on the driver, as for any scan.
    Files are read in passes, each filtered by a bounded broadcast of bitmasks to avoid shuffling the rows.
    The bitmasks are stored sorted by file, so each pass reads only the range it needs.
    """
    spark = locators_df.sparkSession
    path = scratch(locators_df.sparkSession, "fetched")
    flags = locators_df.drop("locator").columns
    join_keys = {
        "file_hash": unhex(md5("locator.file")),
        "stretch": expr("locator.row DIV 64"),
    }
    bit = expr("shiftleft(1L, int(locator.row % 64))")
    flag_masks = [
        bit_or(when(col(flag), bit).otherwise(0)).alias(flag) for flag in flags
    ]
    masks = (
        locators_df.withColumns(join_keys)
        .groupBy("locator.file", *join_keys)
        .agg(bit_or(bit).alias("mask"), *flag_masks)
    )
    masks = stage(masks.orderBy("file", "stretch"))

    def run_pass(pass_index: int, files: list[str]) -> StructType:
        paths = [escape_glob(unquote(file)) for file in files]
        source_df = spark.read.schema(schema).parquet(*paths).select("*", locator())
        in_pass = col("file").between(min(files, default=""), max(files, default=""))
        pass_masks = broadcast(masks.filter(in_pass).drop("file"))
        matched_df = (
            source_df.withColumns(join_keys)
            .join(pass_masks, list(join_keys))
            .filter(col("mask").bitwiseAND(bit) != 0)
        )
        result_df = matched_df.select(
            *source_df.columns,
            *((col(flag).bitwiseAND(bit) != 0).alias(flag) for flag in flags),
        )
        result_df.write.parquet(f"{path}/pass-{pass_index}")
        return result_df.schema

    passes = enumerate(_batch_files(sorted(masks.groupBy("file").count().collect())))
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PASSES)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_pass), *pass_args)
            for pass_args in passes
        ]
        schemas = [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
    return spark.read.schema(schemas[0]).parquet(path, recursiveFileLookup=True)


def _batch_files(mask_counts: Sequence[Row]) -> Iterator[list[str]]:
    files, num_masks = [], 0
    for file, count in mask_counts:
        if files and num_masks + count > MASKS_PER_PASS:
            yield files
            files, num_masks = [], 0
        files.append(file)
        num_masks += count
    yield files
