"""Queries that replay a snapshot through the streaming jobs in micro-batches, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from answermill.layout import DOCUMENT_SCHEMAS
from answermill.plans.rewrite import with_stored_results
from answermill.queries import USER
from answermill.queries.cleaning import read_cleaned_documents, create_raw_store
from answermill.queries.rewriting import REPLAY_OPTIONS, create_replay_store_and_model
from answermill.sources.snapshot import load, load_posts, rehearsal, restore
from answermill.streaming.documents import DocumentAudit, DocumentRewriter, keep_cleaned
from answermill.streaming.feeds import replay
from answermill.streaming.monitors import ErrorRates, RewriteBacklog
from answermill.streaming.posts import CurrentPairs, PostLanding
from answermill.workspace import scratch


@rehearsal
def stream_ingest_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest each fetch once per tag as it arrives, buffering answers until their question has arrived."""
    landing = PostLanding(spark, scratch(spark, "state"), "all")
    replay(landing.writer, *load_posts(spark, snapshot))
    return landing.read().selectExpr(
        "tag",
        "kind",
        "nvl(answer_id, question_id) AS post_id",
        "fetched_at",
        "question_id",
        "body",
    )


@rehearsal
def stream_pair_posts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain a table of current question-answer pairs, updated when posts are edited or answers are moved."""
    pairs = CurrentPairs(spark, scratch(spark, "state"))
    replay(pairs.writer, *load_posts(spark, snapshot))
    return pairs.read()


@rehearsal
def stream_clean_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert one document per tag and question as raw pages arrive, and return the final documents."""
    store = create_raw_store(spark, snapshot)
    job = partial(keep_cleaned, store, USER, scratch(spark, "state"))
    replay(job, load(spark, snapshot, "raw_files").select("object_key"))
    return read_cleaned_documents(store, "keyed").select(
        "tag", *DOCUMENT_SCHEMAS["keyed"]
    )


@rehearsal
def stream_audit_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check documents for the required keys as they are stored, and return the totals per user and tag."""
    files = load(spark, snapshot, "stored_objects")
    audit = DocumentAudit(restore(files), scratch(spark, "state"))
    replay(audit.writer, files.select("object_key"))
    return audit.totals()


@rehearsal
def stream_rewrite_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Submit each arriving document for rewriting once, and return each outcome with the stored content."""
    store, model = create_replay_store_and_model(spark, snapshot)
    rewriter = DocumentRewriter(store, model, REPLAY_OPTIONS, scratch(spark, "state"))
    replay(
        rewriter.writer, load(spark, snapshot, "stored_objects").select("object_key")
    )
    return with_stored_results(store, rewriter.outcomes.read()).select(
        "object_key", "status", "attempts", "content"
    )


@rehearsal
def stream_rewrite_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Track each document's rewrite status (pending or done) as listing pages arrive."""
    backlog = RewriteBacklog(spark, scratch(spark, "state"))
    replay(backlog.writer, load(spark, snapshot, "listing_pages"))
    return backlog.read()


@rehearsal
def stream_model_error_rates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain hourly rate-limit and error counts as model calls are logged."""
    error_rates = ErrorRates(spark, scratch(spark, "state"))
    replay(
        error_rates.writer,
        load(spark, snapshot, "model_calls").select(
            "call_id", "called_at", "error_kind"
        ),
    )
    return error_rates.read()
