"""Multi-job pipelines. Each job reads its input from the store, so it can also be rerun independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from answermill.chat.model import ChatModel
from answermill.functions.keys import tag_of
from answermill.layout import CLEANED_ZONE, DEFAULT_TAG, Tags, subfolder, tag_folders
from answermill.operators.rewriting import RewriteOptions
from answermill.plans.check import check_destinations
from answermill.plans.clean import clean, clean_landed
from answermill.plans.ingest import ingest
from answermill.plans.rewrite import RewriteRun, rewrite_pending
from answermill.sources.store import ObjectStore, create_prefix_df


def build_checked_corpus(
    questions: DataFrame,
    answers: DataFrame,
    store: ObjectStore,
    user: str,
    tags: str | Sequence[str] = DEFAULT_TAG,
) -> DataFrame:
    """Ingest fetched posts, clean them into six-key contract documents, and return the check results per `tag`."""
    ingest(questions, answers, store, user, tags)
    clean_landed(store, user, tags, shape="contract")
    prefixes = create_prefix_df(
        store.spark, tag_folders(subfolder(CLEANED_ZONE, user), tags)
    )
    return check_destinations(store, prefixes).select(tag_of("prefix"), "*")


def clean_and_rewrite(
    store: ObjectStore,
    user: str,
    model: ChatModel,
    options: RewriteOptions,
    tags: Tags = DEFAULT_TAG,
) -> RewriteRun:
    """Clean raw pages, then rewrite the user's documents that have no rewrite yet."""
    clean(store, user, tags)
    return rewrite_pending(store, model, options, subfolder(CLEANED_ZONE, user))
