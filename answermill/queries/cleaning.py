"""Cleaning and export runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from answermill.functions.keys import tag_of
from answermill.layout import (
    CLEANED_ZONE,
    DEFAULT_TAG,
    EXPORT_ZONE,
    RAW_ZONE,
    DOCUMENT_SCHEMAS,
    Tags,
    tag_folders,
)
from answermill.operators.fetches import order_by_accepted_then_votes
from answermill.operators.pairs import parse_document_fields
from answermill.plans.check import require_complete
from answermill.plans.clean import (
    clean,
    clean_each_tag,
    clean_fetches,
    clean_and_report_changes,
)
from answermill.plans.export import export_pairs, read_pair_table, write_pair_table
from answermill.plans.incremental import clean_changes
from answermill.queries import SECOND_LOAD_START, USER
from answermill.sources.pages import RawInput
from answermill.sources.snapshot import (
    create_scratch_store,
    load,
    load_files,
    load_posts,
    rehearsal,
    restore,
)
from answermill.sources.store import ObjectStore
from answermill.workspace import scratch, stage

logger = logging.getLogger(__name__)


def create_raw_store(
    spark: SparkSession, snapshot: str, tags: Tags = None
) -> ObjectStore:
    """Create a scratch store containing the snapshot's raw files for the given tags."""
    return restore(
        load_files(spark, snapshot, "raw_files", tag_folders(RAW_ZONE, tags))
    )


def read_cleaned_documents(store: ObjectStore, shape: str) -> DataFrame:
    """Read each cleaned document's key, tag, content and parsed fields. All must use the `shape` schema."""
    return parse_document_fields(store.read(CLEANED_ZONE), shape).withColumn(
        "tag", tag_of()
    )


@rehearsal
def clean_one_tag(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the default tag, and return the exact text of each document."""
    store = create_raw_store(spark, snapshot, DEFAULT_TAG)
    clean(store, USER, DEFAULT_TAG)
    return read_cleaned_documents(store, "keyed").select(
        "object_key", "question_id", "content"
    )


@rehearsal
def clean_all_tags(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the seven default tags in one run, keeping the newest answer per tag and answered question."""
    store = create_raw_store(spark, snapshot, "all")
    clean(store, USER, "all")
    return read_cleaned_documents(store, "keyed").select(
        "object_key", "tag", *DOCUMENT_SCHEMAS["keyed"]
    )


@rehearsal
def clean_contract_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean every tag into the six-key documents required by the acceptance check, and validate each file."""
    store = create_raw_store(spark, snapshot)
    clean(store, USER, tags=None, shape="contract")
    require_complete(files := stage(store.read(CLEANED_ZONE)))
    return parse_document_fields(files, "contract").select(
        "object_key", *DOCUMENT_SCHEMAS["contract"]
    )


@rehearsal
def clean_tags_independently(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean in strict mode, so that a tag with invalid input fails after one retry while the others succeed."""
    return clean_each_tag(
        create_raw_store(spark, snapshot, "all"), USER, "all", retry_seconds=0
    )


@rehearsal
def clean_into_existing_store(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean into the snapshot's cleaned zone, and report every file in the store as created, replaced or kept."""
    target = restore(load(spark, snapshot, "stored_objects"))
    changes = clean_and_report_changes(
        create_raw_store(spark, snapshot, "all"), target, USER, "all"
    )
    files = target.read().join(changes, "object_key", "left")
    return files.selectExpr("object_key", "nvl(effect, 'kept') AS effect", "content")


@rehearsal
def clean_changed_questions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean incrementally before and after the second load, and return the documents written by the second run."""
    files = load(spark, snapshot, "raw_files")
    state_dir = scratch(spark, "state")
    store = restore(files.filter(f"modified_at < {SECOND_LOAD_START}"))
    clean_changes(store, USER, state_dir)
    store.write(files.filter(f"modified_at >= {SECOND_LOAD_START}"))
    return clean_changes(store, USER, state_dir)


@rehearsal
def clean_with_best_answer(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the fetched posts, keeping each question's accepted answer or else the one with the most votes."""
    store = create_scratch_store(spark)
    clean_fetches(
        *load_posts(spark, snapshot), store, USER, "all", order_by_accepted_then_votes()
    )
    return read_cleaned_documents(store, "contract").selectExpr(
        "tag",
        "question_id",
        "answer_id",
        "title",
        "question AS question_body",
        "answer AS answer_body",
    )


def _export_and_read_pairs(
    spark: SparkSession, snapshot: str, naming: str
) -> DataFrame:
    store = create_raw_store(spark, snapshot)
    logger.info("%s export: %s", naming, export_pairs(store, store, naming=naming))
    key_pattern = r"([^/]+)_dataset/pair_([^/]+)\.json\z"
    return parse_document_fields(store.read(EXPORT_ZONE), "anonymous").withColumns(
        {
            "tag": regexp_extract("object_key", key_pattern, 1),
            "name": regexp_extract("object_key", key_pattern, 2),
        }
    )


@rehearsal
def export_numbered_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export every pair to a file without IDs, numbered from 0 within its tag."""
    files = _export_and_read_pairs(spark, snapshot, "numbered")
    return files.selectExpr(
        "tag",
        "bigint(name) AS pair_index",
        "object_key",
        *DOCUMENT_SCHEMAS["anonymous"],
    )


@rehearsal
def export_unique_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export every pair to a uniquely named file without IDs, so that no answer is overwritten."""
    return _export_and_read_pairs(spark, snapshot, "unique").select(
        "object_key", "tag", *DOCUMENT_SCHEMAS["anonymous"]
    )


def overwrite_tag_partitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write all tags' first-load pairs, overwrite the seven default tags' partitions, and return the table."""
    table_path = scratch(spark, "pairs")
    first_load_files = load(spark, snapshot, "raw_files").filter(
        f"modified_at < {SECOND_LOAD_START}"
    )
    write_pair_table(RawInput.parse(first_load_files).posts, table_path, run_no=1)
    default_tag_files = load_files(
        spark, snapshot, "raw_files", tag_folders(RAW_ZONE, "all")
    )
    write_pair_table(RawInput.parse(default_tag_files).posts, table_path, run_no=2)
    return read_pair_table(spark, table_path)
