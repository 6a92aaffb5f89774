"""Cleaning jobs that transform raw pages into one JSON document per tag and answered question."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from answermill.functions.keys import document_key
from answermill.layout import (
    CLEANED_ZONE,
    DEFAULT_TAG,
    RAW_ZONE,
    Tags,
    resolve_tags,
    subfolder,
    tag_folders,
)
from answermill.operators.fetches import build_best_answer_pairs
from answermill.operators.grouping import SortColumns
from answermill.operators.pairs import NEWEST_ANSWER, document, select_pair_per_question
from answermill.operators.raw_reports import get_answered_questions, count_pages
from answermill.sources.pages import (
    LANDED_ITEM_FIELDS,
    BrokenPagesError,
    RawInput,
    list_pages,
    read_raw,
)
from answermill.sources.store import READ_ERRORS, ObjectStore
from answermill.workspace import scratch_scope, stage

logger = logging.getLogger(__name__)

RETRY_SECONDS = 300

_TAG_REPORT_SCHEMA = (
    "tag string, status string, attempts int, "
    "question_pages bigint, answer_pages bigint, broken_pages bigint, documents bigint"
)


@dataclass(frozen=True)
class RunReport:
    """Counts of the files written and the malformed pages quarantined by a run."""

    files: int
    broken_pages: int


def write_cleaned(
    pairs: DataFrame, store: ObjectStore, user: str, shape: str = "keyed"
) -> int:
    """Write one pair per tag and question to cleaned/USER/TAG/qa_pair_ID.json."""
    return store.write_documents(pairs, document_key(user), document(shape), "clean")


def clean(
    store: ObjectStore,
    user: str,
    tags: Tags = DEFAULT_TAG,
    shape: str = "keyed",
    answer_order: SortColumns = NEWEST_ANSWER,
    strict: bool = False,
    target: ObjectStore | None = None,
) -> RunReport:
    """Clean the pages under input/TAG. Malformed pages are quarantined; if `strict`, the run fails before writing.

    Documents are written to `target`, which defaults to `store`. The output depends only on the posts, not on their
    order or pagination, so reruns are idempotent.
    """
    with scratch_scope(store.spark):
        raw = read_raw(store, tags)
        broken_pages = raw.quarantine(store, strict)
        pairs = select_pair_per_question(raw.verbatim_posts, answer_order)
        return RunReport(
            write_cleaned(pairs, target or store, user, shape), broken_pages
        )


def clean_landed(
    store: ObjectStore, user: str, tags: Tags = DEFAULT_TAG, shape: str = "contract"
) -> RunReport:
    """Clean the pages ingested under input/USER/TAG, using the latest fetch of each post."""
    with scratch_scope(store.spark):
        raw = read_raw(store, tags, subfolder(RAW_ZONE, user), LANDED_ITEM_FIELDS)
        broken_pages = raw.quarantine(store)
        pairs = select_pair_per_question(
            raw.verbatim_posts,
            [*NEWEST_ANSWER, "fetched_at"],
            question_order=["fetched_at"],
        )
        return RunReport(write_cleaned(pairs, store, user, shape), broken_pages)


def clean_fetches(
    questions: DataFrame,
    answers: DataFrame,
    store: ObjectStore,
    user: str,
    tags: str | Sequence[str],
    answer_order: SortColumns,
    shape: str = "contract",
) -> int:
    """Clean fetched posts directly, so that `answer_order` can use any of their fields, such as votes."""
    return write_cleaned(
        build_best_answer_pairs(questions, answers, tags, answer_order),
        store,
        user,
        shape,
    )


def clean_and_report_changes(
    source: ObjectStore, target: ObjectStore, user: str, tags: Tags = DEFAULT_TAG
) -> DataFrame:
    """Clean into a store that may already hold documents, and report each written key as "created" or "replaced"."""
    raw = read_raw(source, tags)
    raw.quarantine(source)
    existing_keys = stage(target.list(tag_folders(subfolder(CLEANED_ZONE, user), tags)))
    write_cleaned(select_pair_per_question(raw.verbatim_posts), target, user)
    written_keys = get_answered_questions(raw.posts).select(
        document_key(user).alias("object_key")
    )
    return written_keys.join(
        existing_keys.withColumn("effect", lit("replaced")), "object_key", "left"
    ).fillna("created")


def clean_each_tag(
    store: ObjectStore,
    user: str,
    tags: str | Sequence[str] = "all",
    retries: int = 1,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Clean in strict mode with failures isolated per tag, and return one report row per tag.

    A tag with a malformed page, or missing its question or answer pages, writes nothing, and each bad file is logged.
    It is retried after `retry_seconds`, in case its pages were still being ingested. A tag that cannot be listed or
    written is also retried, and its counts are null.
    """
    reports, pending_tags = {}, resolve_tags(tags)
    for attempt in range(1, retries + 2):
        for tag, status, *counts in _clean_with_per_tag_fallback(
            store, user, pending_tags
        ):
            reports[tag] = (tag, status, attempt, *counts)
        pending_tags = [
            tag for tag, status, *_ in reports.values() if status == "failed"
        ]
        if not pending_tags or attempt > retries:
            break
        sleep(retry_seconds)
    return store.spark.createDataFrame(
        list(reports.values()), _TAG_REPORT_SCHEMA
    ).coalesce(1)


def _clean_with_per_tag_fallback(
    store: ObjectStore, user: str, tags: list[str]
) -> list[tuple]:
    """Clean all tags in one Spark plan. On a storage error, rerun them one at a time to isolate the failing tags."""
    try:
        return _clean_valid_tags(store, user, tags)
    except (PySparkException, Py4JJavaError) as error:
        if len(tags) > 1:
            return [
                report
                for tag in tags
                for report in _clean_with_per_tag_fallback(store, user, [tag])
            ]
        logger.error("the tag %s failed: %s", tags[0], error)
        return [(tags[0], "failed", None, None, None, None)]


def _clean_valid_tags(store: ObjectStore, user: str, tags: list[str]) -> list[tuple]:
    """Clean the valid tags and report on all of them. Collects at most one row per requested tag to the driver."""
    with scratch_scope(store.spark):
        # Treat an unreadable page as malformed, so that it also fails only its own tag.
        raw = RawInput.parse(store.fetch(list_pages(store, tags), null_if=READ_ERRORS))
        page_counts = dict.fromkeys(tags, (0, 0, 0)) | {
            tag: counts for tag, *counts in count_pages(raw.pages).collect()
        }
        valid_tags = [
            tag
            for tag, (questions, answers, broken) in page_counts.items()
            if questions and answers and not broken
        ]
        try:
            raw.quarantine(store, strict=True)
        except BrokenPagesError as error:
            logger.warning("%s", error)
        document_counts = {}
        if valid_tags:
            posts = raw.verbatim_posts.filter(col("tag").isin(valid_tags))
            write_cleaned(select_pair_per_question(posts), store, user)
            document_counts = dict(
                get_answered_questions(posts).groupBy("tag").count().collect()
            )
    return [
        (
            tag,
            "done" if tag in valid_tags else "failed",
            *page_counts[tag],
            document_counts.get(tag, 0),
        )
        for tag in tags
    ]
