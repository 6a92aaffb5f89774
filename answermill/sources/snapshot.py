"""Load and restore snapshots: folders of Parquet tables that record fetched posts, stored files and model calls."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from answermill.operators.prefixes import starts_with_any
from answermill.sources.files import EscapedFiles
from answermill.sources.inventory import InventoriedStore
from answermill.sources.store import ObjectStore
from answermill.workspace import scratch, scratch_scope, stage

logger = logging.getLogger(__name__)

_AUTHOR_FIELD = "author struct<display_name: string, reputation: int>"
_FILES_SCHEMA = "object_key string, modified_at timestamp, content string"
_LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp"

SCHEMAS = {
    "question_posts": (
        "question_id bigint, fetched_at timestamp, tags array<string>, title string, body string, link string, "
        f"score int, {_AUTHOR_FIELD}, created_at timestamp"
    ),
    "answer_posts": (
        "answer_id bigint, fetched_at timestamp, question_id bigint, body string, score int, is_accepted boolean, "
        f"{_AUTHOR_FIELD}, created_at timestamp"
    ),
    "raw_files": _FILES_SCHEMA,
    "stored_objects": _FILES_SCHEMA,
    "listing_pages": (
        "page_id bigint, listed_at timestamp, listing_id bigint, prefix string, page_token string, next_token string, "
        "entries array<struct<object_key: string, size_bytes: bigint, modified_at: timestamp>>"
    ),
    "model_calls": (
        "call_id bigint, called_at timestamp, object_key string, error_kind string, reply string, "
        "latency_ms int, prompt_tokens int, reply_tokens int"
    ),
    "destinations": "prefix string, added_at timestamp",
    "tag_requests": "request_id bigint, tags array<string>, match_all boolean",
}


def load(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    """Load a snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{snapshot}/{table}.parquet")


def load_posts(spark: SparkSession, snapshot: str) -> tuple[DataFrame, DataFrame]:
    """Load the fetched posts as (questions, answers)."""
    return load(spark, snapshot, "question_posts"), load(
        spark, snapshot, "answer_posts"
    )


def load_files(
    spark: SparkSession, snapshot: str, table: str, prefixes: Sequence[str]
) -> DataFrame:
    """Load the snapshot's files under a short list of prefixes. The filter is pushed down to the Parquet scan."""
    return load(spark, snapshot, table).filter(starts_with_any(prefixes))


def load_inventory(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the snapshot's cleaned zone as a detailed listing: `object_key`, `size_bytes` and `modified_at`."""
    files = load(spark, snapshot, "stored_objects")
    return files.selectExpr(
        "object_key", "bigint(octet_length(content)) AS size_bytes", "modified_at"
    )


def rehearsal(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to run in its own scratch scope. Its result is staged and its scratch files are cleaned up."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        result_path = scratch(spark, "result")
        with scratch_scope(spark):
            return stage(query(spark, *args, **kwargs), result_path)

    return wrapper


def create_scratch_store(spark: SparkSession) -> ObjectStore:
    """Create a store in scratch space. It accepts any object key, since a snapshot may come from a bucket."""
    return ObjectStore(spark, scratch(spark, "store"), layout=EscapedFiles)


def restore(files: DataFrame, use_inventory: bool = False) -> ObjectStore:
    """Restore snapshot files unchanged to a scratch store, where a job can run without touching the real store.

    With `use_inventory`, the store tracks the keys reported by its write tasks and never lists its folders.
    """
    spark = files.sparkSession
    start_time = time.perf_counter()
    store = create_scratch_store(spark)
    if use_inventory:
        store = InventoriedStore(store, scratch(spark, "inventory"))
        store.take_stock(spark.createDataFrame([], _LISTING_SCHEMA).limit(0))
    logger.info(
        "restored %d files in %.1f seconds",
        store.write(files),
        time.perf_counter() - start_time,
    )
    return store
