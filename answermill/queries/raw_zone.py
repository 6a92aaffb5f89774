"""Data quality checks and reports on the raw pages."""

from pyspark.sql import DataFrame, SparkSession

from answermill.operators import raw_reports
from answermill.queries import USER
from answermill.queries.cleaning import create_raw_store
from answermill.sources.pages import (
    RawInput,
    explode_items,
    list_pages,
    parse_pages,
    read_raw,
)
from answermill.sources.snapshot import load, rehearsal, restore


def load_recorded_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    return parse_pages(load(spark, snapshot, "raw_files"))


def recorded_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    return explode_items(load_recorded_pages(spark, snapshot))


@rehearsal
def validate_raw_files(
    spark: SparkSession, snapshot: str, strict: bool = False
) -> DataFrame:
    """Validate every raw file and quarantine invalid pages. If `strict`, any invalid page raises an error."""
    store = restore(load(spark, snapshot, "raw_files"))
    raw = RawInput.parse(store.read())
    raw.quarantine(store, strict)
    return raw.pages.select(
        "object_key", "tag", "kind", "verdict", "item_count", "null_count"
    )


@rehearsal
def flatten_raw_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flatten the valid pages of all tags into one row per post, with its source page and item index."""
    store = create_raw_store(spark, snapshot)
    raw = read_raw(store)
    raw.quarantine(store)
    return raw.posts.select(
        "object_key",
        "item_index",
        "tag",
        "kind",
        "question_id",
        "answer_id",
        "title",
        "link",
        "body",
    )


@rehearsal
def infer_item_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the fields and types observed in the raw files to detect schema drift."""
    store = create_raw_store(spark, snapshot)
    return raw_reports.profile_item_field_types(store.fetch(list_pages(store)))


def clean_run_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the records that cleaning reads, pairs, keeps and drops for each tag."""
    return raw_reports.compute_run_counts(load_recorded_pages(spark, snapshot))


def pages_to_fetch_again(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find pages that are invalid, or were expected but never ingested."""
    return raw_reports.find_missing_pages(load_recorded_pages(spark, snapshot))


def unpaired_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the unmatched posts that cleaning drops, and flag those with a match under another tag."""
    return raw_reports.find_unpaired_posts(recorded_posts(spark, snapshot))


def overwritten_answers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the answers that are dropped when only the latest answer per question is kept."""
    return raw_reports.find_superseded_answers(recorded_posts(spark, snapshot))


def repeated_raw_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find posts ingested more than once under a tag, distinguishing exact duplicates from edits."""
    return raw_reports.find_duplicate_posts(recorded_posts(spark, snapshot))


def cross_tag_overlap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the questions shared by each pair of tags, which are duplicated in the combined corpus."""
    return raw_reports.compute_tag_overlap(recorded_posts(spark, snapshot))


def reconcile_raw_and_cleaned(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile stored documents with those expected from the raw pages, marking each present, missing or leftover."""
    return raw_reports.check_document_coverage(
        recorded_posts(spark, snapshot), load(spark, snapshot, "stored_objects"), USER
    )
