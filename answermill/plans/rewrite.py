"""Rewrite jobs that send stored documents to a chat model and write each result next to its source.

Progress is tracked only in the store, so an interrupted run can be resumed by running it again.
"""

import itertools
import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from answermill.chat.model import ChatModel
from answermill.functions.keys import is_output, is_source, rewrite_key
from answermill.layout import (
    CLEANED_ZONE,
    INJECTED_MARKER,
    PREVIEW_MARKER,
    REWRITE_MARKER,
)
from answermill.operators.rewriting import RewriteOptions, rewrite_records
from answermill.operators.siblings import pending, check_rewrite_health
from answermill.sources.store import NOT_FOUND_ERRORS, READ_ERRORS, ObjectStore
from answermill.sources.tables import Table
from answermill.workspace import stage

logger = logging.getLogger(__name__)

# Number of keys returned per list request.
LISTING_PAGE_SIZE = 1000

_LOG_ENTRY_SCHEMA = (
    "logged_at timestamp, object_key string, cause string, attempts int, "
    "error_kind string, reply string, message string"
)
_PREVIEW_SCHEMA = "object_key string, target_key string, outcome string, original string, proposed string"


@dataclass(frozen=True)
class RewriteRun:
    """Result of a run: one persisted `rewrite_records` row per document, and document counts by status."""

    outcomes: DataFrame
    totals: dict[str, int]


class FailureLog(Table):
    """Append-only log of the key and cause for each document left pending, written as a run progresses."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LOG_ENTRY_SCHEMA)

    def record(self, outcomes: DataFrame) -> None:
        unwritten = outcomes.filter("status <> 'written'")
        self.append(
            unwritten.selectExpr(
                "*",
                "current_timestamp() AS logged_at",
                "outcome AS cause",
                "error AS message",
            )
        )


def _list_with_siblings(
    store: ObjectStore, prefix: str, details: bool = False
) -> DataFrame:
    """List a prefix. If it contains ".json", its rewrites have a different prefix, which is also listed."""
    return stage(
        store.list(sorted({prefix, prefix.replace(".json", REWRITE_MARKER)}), details)
    )


def find_pending(store: ObjectStore, prefix: str = CLEANED_ZONE) -> DataFrame:
    """Find the sources under the prefix that have no rewrite yet, without reading any files."""
    return pending(_list_with_siblings(store, prefix))


def find_outdated(store: ObjectStore, prefix: str = CLEANED_ZONE) -> DataFrame:
    """Find the sources whose rewrite is "damaged" or "stale", reported as `reason`. Only the rewrites are read."""
    listing = _list_with_siblings(store, prefix, details=True)
    rewrites = store.fetch(listing.filter(is_output()), null_if=NOT_FOUND_ERRORS)
    outdated = check_rewrite_health(rewrites, listing).filter(
        "status IN ('damaged', 'stale')"
    )
    return stage(
        outdated.selectExpr(
            "source_key AS object_key", "object_key AS output_key", "status AS reason"
        )
    )


def rewrite_keys(
    store: ObjectStore,
    work_items: DataFrame,
    model: ChatModel,
    options: RewriteOptions,
    run_no: int = 1,
    receipts: str | None = None,
    log: FailureLog | None = None,
) -> RewriteRun:
    """Rewrite the given sources (`object_key`, `output_key`).

    Rejected responses are quarantined under their source's key.
    """
    totals = dict.fromkeys(("written", "skipped", "rejected", "failed"), 0)

    def commit_batch(outcomes: DataFrame) -> None:
        counts = dict(outcomes.groupBy("status").count().collect())
        totals.update(
            {status: totals[status] + count for status, count in counts.items()}
        )
        if log and counts.keys() - {"written"}:
            log.record(outcomes)
        if "written" in counts:
            store.note_written(
                outcomes.filter("status = 'written'").selectExpr(
                    "output_key AS object_key"
                ),
                "rewrite",
            )
        if "rejected" in counts:
            rejected = outcomes.filter("status = 'rejected'")
            store.quarantine(
                rejected.selectExpr(
                    "object_key", "error AS reason", "result AS content"
                )
            )
        logger.info("rewrite run %d so far: %s", run_no, totals)

    return RewriteRun(
        rewrite_records(
            work_items, model, options, store, run_no, receipts, commit_batch
        ),
        totals,
    )


def rewrite_pending(
    store: ObjectStore,
    model: ChatModel,
    options: RewriteOptions,
    prefix: str = CLEANED_ZONE,
    log: FailureLog | None = None,
) -> RewriteRun:
    """Rewrite every pending source under the prefix. Skipped and failed sources stay pending."""
    return rewrite_keys(store, find_pending(store, prefix), model, options, log=log)


def rewrite_outdated(
    store: ObjectStore,
    model: ChatModel,
    options: RewriteOptions,
    prefix: str = CLEANED_ZONE,
    log: FailureLog | None = None,
) -> RewriteRun:
    """Reprocess the sources from `find_outdated`. An existing rewrite is overwritten only by a valid result."""
    outdated = find_outdated(store, prefix)
    run = rewrite_keys(
        store, outdated, model, replace(options, results="replace"), log=log
    )
    return replace(
        run, outcomes=run.outcomes.join(outdated.drop("output_key"), "object_key")
    )


def with_stored_results(store: ObjectStore, outcomes: DataFrame) -> DataFrame:
    """Add a `content` column with the stored rewrite for written outcomes, and null for the others."""
    swapped_keys = {"object_key": col("output_key"), "output_key": col("object_key")}
    written = store.fetch(
        outcomes.filter("status = 'written'").withColumns(swapped_keys)
    ).withColumns(swapped_keys)
    return written.unionByName(
        outcomes.filter("status <> 'written'"), allowMissingColumns=True
    )


def rewrite_until_no_progress(
    store: ObjectStore,
    model: ChatModel,
    options: RewriteOptions,
    prefix: str = CLEANED_ZONE,
    log: FailureLog | None = None,
) -> DataFrame:
    """Retry pending sources until a run writes no new rewrites.

    Returns each source's final `status`, the number of `runs` that processed it and its total `calls`.
    """
    if options.stop_after is not None:
        raise ValueError(
            "runs that stop early cannot tell whether the rewrite has settled"
        )
    work_items = find_pending(store, prefix).withColumn("earlier_calls", lit(0))
    completed = []
    for run_no in itertools.count(1):
        run = rewrite_keys(store, work_items, model, options, run_no, log=log)
        run_summary = run.outcomes.selectExpr(
            "object_key", "status", f"{run_no} AS runs", "calls"
        )
        if not run.totals["written"]:
            return reduce(DataFrame.unionByName, completed, run_summary)
        completed.append(run_summary.filter("status = 'written'"))
        unwritten = run.outcomes.filter("status <> 'written'")
        work_items = unwritten.selectExpr(
            "object_key", "output_key", "calls AS earlier_calls"
        )


def get_first_keys(keys: DataFrame, count: int = LISTING_PAGE_SIZE) -> DataFrame:
    """Return the first `count` keys in byte order, matching the first page of a listing."""
    return keys.orderBy("object_key").limit(count)


def preview(
    store: ObjectStore,
    model: ChatModel,
    options: RewriteOptions,
    prefix: str = CLEANED_ZONE,
    page_size: int = LISTING_PAGE_SIZE,
) -> DataFrame:
    """Dry-run a prompt on the first listing page, with one model call per document and no writes to the store.

    Returns each document's `target_key`, its `status` ("ok", "failed" or "unreadable") and the `proposed` text.
    """
    return _dry_run(
        store, get_first_keys(store.list(prefix), page_size), model, options
    ).selectExpr(
        "object_key",
        "target_key",
        "IF(outcome IN ('ok', 'unreadable'), outcome, 'failed') AS status",
        "proposed",
    )


def save_preview(
    store: ObjectStore,
    model: ChatModel,
    options: RewriteOptions,
    report_path: str,
    prefix: str = CLEANED_ZONE,
) -> DataFrame:
    """Preview all documents under the prefix, saving results incrementally to a new Parquet table at `report_path`.

    Each row has the `target_key`, the `outcome` ("ok" or the failure cause), and the `original` and `proposed` text.
    """
    # Create the table first to fail fast on an invalid or existing path, before paying for any model calls.
    store.spark.createDataFrame([], _PREVIEW_SCHEMA).limit(0).write.parquet(report_path)

    def save_batch(outcomes: DataFrame) -> None:
        # No need to repartition: the outcomes were partitioned by key for the model calls and persisted that way.
        rows = store.fetch(
            _to_preview_rows(outcomes), null_if=READ_ERRORS, spread=False
        )
        rows.selectExpr(
            "* EXCEPT (content)", "make_valid_utf8(content) AS original"
        ).write.parquet(report_path, "append")

    _dry_run(store, store.list(prefix), model, options, on_commit=save_batch)
    return store.spark.read.schema(_PREVIEW_SCHEMA).parquet(report_path)


def _dry_run(
    store: ObjectStore,
    keys: DataFrame,
    model: ChatModel,
    options: RewriteOptions,
    **kwargs: object,
) -> DataFrame:
    work_items = keys.filter(is_source(marker=INJECTED_MARKER)).withColumn(
        "output_key", rewrite_key(marker=PREVIEW_MARKER)
    )
    dry_run_options = replace(
        options, retry=replace(options.retry, max_attempts=1), results="return"
    )
    return _to_preview_rows(
        rewrite_records(stage(work_items), model, dry_run_options, store, **kwargs)
    )


def _to_preview_rows(outcomes: DataFrame) -> DataFrame:
    success_condition = "outcome IN ('written', 'skipped')"
    return outcomes.selectExpr(
        "object_key",
        "output_key AS target_key",
        f"IF({success_condition}, 'ok', IF(outcome = 'retries_exhausted', 'call_error', outcome)) AS outcome",
        f"IF({success_condition}, result, NULL) AS proposed",
    )
