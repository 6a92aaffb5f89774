"""Ingestion: store fetched posts unmodified, so that cleaning can be replayed without refetching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from answermill.layout import ANSWERS, DEFAULT_TAG, QUESTIONS, RAW_ZONE, subfolder
from answermill.operators.paging import (
    EMPTY_PAGE,
    PAGE_SIZE,
    build_landing_items,
    paginate_items,
)
from answermill.sources.pages import list_pages
from answermill.sources.snapshot import SCHEMAS
from answermill.sources.store import ObjectStore
from answermill.sources.tables import KeyedTable
from answermill.workspace import scratch_scope, stage


def ingest(
    questions: DataFrame,
    answers: DataFrame,
    store: ObjectStore,
    user: str,
    tags: str | Sequence[str] = DEFAULT_TAG,
    page_size: int = PAGE_SIZE,
) -> int:
    """Write the tags' questions and their answers as pages under input/USER/TAG, and return the file count.

    Each load replaces the previous load of the same tags. Obsolete pages are overwritten with an empty page,
    which removes stale items without requiring delete permissions.
    """
    zone = subfolder(RAW_ZONE, user)
    with scratch_scope(store.spark):
        existing_pages = stage(list_pages(store, tags, zone))
        pages = paginate_items(
            build_landing_items(questions, answers, tags), zone, page_size
        )
        if not existing_pages.isEmpty():
            pages = pages.join(existing_pages, "object_key", "full").fillna(
                EMPTY_PAGE, ["content"]
            )
        return store.write(pages)


class CurrentPosts:
    """Persisted question and answer tables that hold the latest fetch of each post."""

    def __init__(self, spark: SparkSession, path: str):
        def create_table(kind: str, schema: str, id_column: str) -> KeyedTable:
            return KeyedTable(
                spark, f"{path}/{kind}", schema, key=[id_column], version=["fetched_at"]
            )

        self.questions = create_table(
            QUESTIONS, SCHEMAS["question_posts"], "question_id"
        )
        self.answers = create_table(ANSWERS, SCHEMAS["answer_posts"], "answer_id")

    def merge(
        self, questions: DataFrame, answers: DataFrame, batch_id: int | None = None
    ) -> None:
        """Upsert a batch. Only a newer fetch replaces a post, so interrupted or late batches are safe to replay."""
        self.questions.upsert(questions, batch_id)
        self.answers.upsert(answers, batch_id)

    def read(self) -> DataFrame:
        """Return the union of both tables, with each post's `kind` and `post_id`."""
        questions = self.questions.read().withColumns(
            {"kind": lit(QUESTIONS), "post_id": col("question_id")}
        )
        answers = self.answers.read().withColumns(
            {"kind": lit(ANSWERS), "post_id": col("answer_id")}
        )
        return questions.unionByName(answers, allowMissingColumns=True)
