"""Corpus table schemas and shared helpers, including joining results computed on narrow rows back to documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from answermill.workspace import prepare_workers

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The Python UDF flushes a batch of results after processing this many input bytes.
_OUTPUT_BATCH_BYTES = 1 << 20


def load(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a table from the corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{corpus_dir}/{table}.parquet")


def text_or_empty(column: str | Column = "text") -> Column:
    return coalesce(column, lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a document's join `key` from its id and a hash of its text and `extra_cols`.

    The key is never null and distributes across partitions even when ids are missing. It is cast to the type it has
    when read back from storage; otherwise a join with a stored table would cast the key and trigger another shuffle.
    """
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_cols))
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("key")


def join_on_document_key(
    docs: DataFrame,
    annotations: DataFrame,
    how: str,
    key: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Join documents with `annotations` on `key`. If `once` is set, deduplicate the documents by key first.

    Document columns are packed into a struct during the join to avoid name collisions, including among themselves.
    """
    added_cols = (
        [] if how in ("left_semi", "left_anti") else annotations.drop("key").columns
    )
    packed = docs.drop(*added_cols).select(
        document_key() if key is None else key, struct("*").alias("document")
    )
    return (
        (packed.dropDuplicates(["key"]) if once else packed)
        .join(annotations, "key", how)
        .select("document.*", *added_cols)
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def hash_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, so the result is independent of partitioning.

    A hash threshold filters rows before the shuffle. Otherwise every task would emit up to `max_rows` rows.
    """
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    row_hash = uniform_hash(*df.columns, lit(seed))
    return (
        df.where(row_hash < fraction)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. Inlined in an array function, it may run per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_bytes(
    mapper_factory: Callable[[], Callable[[bytes], object]],
    result_type: pa.DataType,
    values: Column,
) -> Column:
    """Apply a mapper to the bytes of each string or binary value in an Arrow UDF, treating null as empty.

    `mapper_factory` is called once per task to create the mapper.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            results, input_bytes = [], 0
            for value in batch:
                data = value.as_py() or b""
                results.append(mapper(data))
                input_bytes += len(data)
                if input_bytes >= _OUTPUT_BATCH_BYTES:
                    yield pa.array(results, result_type)
                    results, input_bytes = [], 0
            if results:
                yield pa.array(results, result_type)

    prepare_workers(SparkSession.active())
    return arrow_udf(map_batches, from_arrow_type(result_type))(values.cast("binary"))
