"""Rewrite jobs that replay recorded model calls against the recorded store, and reports on those jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer

from answermill.chat.hosted import HostedModel
from answermill.chat.model import NO_BACKOFF
from answermill.chat.recorded import RecordedModel
from answermill.functions.keys import is_output
from answermill.operators import call_log, siblings
from answermill.operators.rewriting import RewriteOptions, add_chat_messages
from answermill.plans.clean import clean
from answermill.plans.rewrite import (
    FailureLog,
    find_pending,
    preview,
    rewrite_outdated,
    rewrite_pending,
    rewrite_until_no_progress,
    save_preview,
    with_stored_results,
)
from answermill.queries import PROMPT, USER
from answermill.queries.cleaning import create_raw_store
from answermill.sources.inventory import InventoriedStore
from answermill.sources.snapshot import load, load_inventory, rehearsal, restore
from answermill.sources.store import ObjectStore
from answermill.workspace import scratch

REPLAY_OPTIONS = RewriteOptions(PROMPT, retry=NO_BACKOFF)
ROOT_PREFIX = ""


def create_replay_store_and_model(
    spark: SparkSession, snapshot: str, inventoried: bool = False
) -> tuple[ObjectStore, RecordedModel]:
    """Restore the recorded cleaned zone to a scratch store and create a model that replays the recorded calls."""
    store = restore(load(spark, snapshot, "stored_objects"), inventoried)
    return store, RecordedModel(load(spark, snapshot, "model_calls"))


@rehearsal
def rewrite_pending_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rewrite every document that has no rewrite yet, and return each outcome with the stored content."""
    store, model = create_replay_store_and_model(spark, snapshot, inventoried=True)
    run = rewrite_pending(store, model, REPLAY_OPTIONS, ROOT_PREFIX)
    return with_stored_results(store, run.outcomes).select(
        "object_key", "output_key", "status", "attempts", "content"
    )


@rehearsal
def rewrite_validated_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rewrite pending documents, preserving code fences in answers and quarantining replies missing a source field."""
    store, model = create_replay_store_and_model(spark, snapshot)
    options = replace(REPLAY_OPTIONS, keep_inner_fences=True, keep_source_names=True)
    run = rewrite_pending(store, model, options, ROOT_PREFIX)
    return with_stored_results(store, run.outcomes).select(
        "object_key", "status", "content"
    )


@rehearsal
def rewrite_resume_after_stop(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stop a rewrite after its first results, resume it in a second run, and return all stored rewrites."""
    store, model = create_replay_store_and_model(spark, snapshot)
    rewrite_pending(
        store,
        model,
        replace(REPLAY_OPTIONS, stop_after=REPLAY_OPTIONS.max_in_flight),
        ROOT_PREFIX,
    )
    rewrite_pending(store, model, REPLAY_OPTIONS, ROOT_PREFIX)
    existing = (
        load(spark, snapshot, "stored_objects")
        .filter(is_output())
        .selectExpr("object_key", "true AS was_stored")
    )
    rewrites = store.read(where=is_output()).join(existing, "object_key", "left")
    return rewrites.selectExpr("object_key", "was_stored IS NULL AS is_new", "content")


@rehearsal
def rewrite_until_settled(spark: SparkSession, snapshot: str) -> DataFrame:
    """Retry skipped and failed documents until a run writes nothing, and return each document's history."""
    return rewrite_until_no_progress(
        *create_replay_store_and_model(spark, snapshot), REPLAY_OPTIONS, ROOT_PREFIX
    )


@rehearsal
def preview_rewrites(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the rewrite on the first listing page's documents, and return each result with its output key."""
    return preview(
        *create_replay_store_and_model(spark, snapshot, inventoried=True),
        REPLAY_OPTIONS,
        ROOT_PREFIX
    )


@rehearsal
def rewrite_with_live_model(
    spark: SparkSession, snapshot: str, prompt: str = PROMPT
) -> DataFrame:
    """Rewrite pending documents with the hosted model from the session config. Raise an error if none is set."""
    model = HostedModel.from_settings(spark)
    store = restore(load(spark, snapshot, "stored_objects"))
    run = rewrite_pending(store, model, RewriteOptions(prompt), ROOT_PREFIX)
    return with_stored_results(store, run.outcomes).select(
        "object_key", "output_key", "status", "attempts", "content"
    )


@rehearsal
def rewrite_stale_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Regenerate corrupt and stale rewrites, and return each outcome with its output file's current content."""
    base_store, model = create_replay_store_and_model(spark, snapshot)
    # Restoring files resets their modification times, so load the recorded timestamps into an inventory.
    store = InventoriedStore(base_store, scratch(spark, "inventory"))
    store.take_stock(load_inventory(spark, snapshot))
    outcomes = rewrite_outdated(store, model, REPLAY_OPTIONS, ROOT_PREFIX).outcomes
    outputs = store.fetch(
        outcomes.withColumnsRenamed(
            {"object_key": "source_key", "output_key": "object_key"}
        )
    )
    return outputs.selectExpr(
        "source_key AS object_key",
        "object_key AS output_key",
        "reason",
        "status",
        "attempts",
        "content",
    )


@rehearsal
def log_rewrite_failures(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rewrite the pending documents, and return the log of those that were skipped or failed."""
    failure_log = FailureLog(spark, scratch(spark, "log"))
    rewrite_pending(
        *create_replay_store_and_model(spark, snapshot),
        REPLAY_OPTIONS,
        ROOT_PREFIX,
        failure_log
    )
    return failure_log.read().drop("logged_at")


@rehearsal
def save_whole_preview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the prompt on every document without modifying the store, and return the saved report."""
    return save_preview(
        *create_replay_store_and_model(spark, snapshot),
        REPLAY_OPTIONS,
        scratch(spark, "report"),
        ROOT_PREFIX
    )


@rehearsal
def maintain_store_inventory(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the store once, clean and rewrite using its inventory, and return the updated inventory."""
    base_store, model = create_replay_store_and_model(spark, snapshot)
    store = InventoriedStore(base_store, scratch(spark, "inventory"))
    clean(create_raw_store(spark, snapshot, "all"), USER, "all", target=store)
    rewrite_pending(store, model, REPLAY_OPTIONS, ROOT_PREFIX)
    pending_keys = find_pending(store, ROOT_PREFIX).selectExpr(
        "object_key", "true AS is_pending"
    )
    return (
        store.inventory()
        .drop("modified_at")
        .join(pending_keys, "object_key", "left")
        .fillna(False)
    )


def build_chat_requests(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build two chat messages per pending document: the prompt, then the full record on a single line."""
    requests = add_chat_messages(
        siblings.pending(load(spark, snapshot, "stored_objects")), PROMPT
    )
    messages = requests.select(
        "object_key", posexplode_outer("messages").alias("message_no", "message")
    )
    return messages.filter("message_no IS NOT NULL").selectExpr(
        "object_key", "message_no", "message.role AS message_role", "message.content"
    )


def parse_model_replies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Strip code fences from the recorded replies and classify each as usable, empty or invalid."""
    return call_log.parse_replies(load(spark, snapshot, "model_calls"))


def rewrite_progress_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count total files, completed sources and pending sources per user and tag."""
    return siblings.compute_progress_counts(load(spark, snapshot, "stored_objects"))


def rewrite_outcome_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the recorded run's documents and model calls per user and outcome, with failures split by cause."""
    documents = siblings.pending(load(spark, snapshot, "stored_objects"))
    return call_log.count_outcomes(
        call_log.get_logged_outcomes(documents, load(spark, snapshot, "model_calls"))
    )


def model_call_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate daily model usage per user, including tokens spent on unusable replies."""
    return call_log.daily_usage(load(spark, snapshot, "model_calls"))


def approx_pending_sizes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the size distribution of pending documents per tag, to plan a rewrite within the model's limits."""
    return siblings.summarize_pending_sizes(load_inventory(spark, snapshot))
