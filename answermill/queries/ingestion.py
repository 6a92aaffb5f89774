"""Ingestion jobs and reports on the fetched posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from answermill.layout import RAW_ZONE, DOCUMENT_SCHEMAS, subfolder
from answermill.operators import fetches
from answermill.plans.chains import build_checked_corpus
from answermill.plans.ingest import CurrentPosts, ingest
from answermill.queries import SECOND_LOAD_START, USER
from answermill.queries.cleaning import read_cleaned_documents
from answermill.sources.pages import LANDED_ITEM_FIELDS, explode_items, parse_pages
from answermill.sources.snapshot import (
    create_scratch_store,
    load,
    load_posts,
    rehearsal,
)
from answermill.workspace import scratch


@rehearsal
def ingest_raw_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the default tags' questions and their answers as raw pages, and return the items read back from them."""
    store = create_scratch_store(spark)
    zone = subfolder(RAW_ZONE, USER)
    ingest(*load_posts(spark, snapshot), store, USER, "all")
    ingested_posts = explode_items(
        parse_pages(store.read(zone), zone, LANDED_ITEM_FIELDS)
    )
    return ingested_posts.select(
        "tag", "kind", "question_id", "answer_id", "fetched_at", "title", "body"
    )


@rehearsal
def ingest_clean_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest, clean and validate the default tags, and return each document with its tag's validation result."""
    store = create_scratch_store(spark)
    validation_results = build_checked_corpus(
        *load_posts(spark, snapshot), store, USER, "all"
    )
    # Small enough to broadcast: one row for each of the seven tags.
    documents = read_cleaned_documents(store, "contract").join(
        broadcast(validation_results), "tag"
    )
    return documents.selectExpr(
        "tag", *DOCUMENT_SCHEMAS["contract"], "passed AS tag_passed"
    )


def merge_refetched_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert two consecutive batches into the current post tables, and return the latest fetch of each post."""
    questions, answers = load_posts(spark, snapshot)
    current_posts = CurrentPosts(spark, scratch(spark, "posts"))
    for batch_filter in (
        f"fetched_at < {SECOND_LOAD_START}",
        f"fetched_at >= {SECOND_LOAD_START}",
    ):
        current_posts.merge(
            questions.filter(batch_filter), answers.filter(batch_filter)
        )
    return current_posts.read().select(
        "kind", "post_id", "question_id", "fetched_at", "title", "body", "score"
    )


def select_posts_by_tags(spark: SparkSession, snapshot: str) -> DataFrame:
    """For each tag request, return the questions matching any or all of its tags, along with their answers."""
    return fetches.select_for_requests(
        load(spark, snapshot, "tag_requests"), *load_posts(spark, snapshot)
    )


def approx_tag_volumes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate question and answer counts per tag, to help choose tags and size an ingestion job."""
    return fetches.estimate_tag_volumes(*load_posts(spark, snapshot))
