"""Clean, audit and rewrite documents as their files arrive in a store. `arrivals` is a stream of `object_key`.

A file deleted before its key arrives is treated as unreadable. Failing on it would block the stream permanently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from answermill.chat.model import ChatModel
from answermill.functions.keys import is_json
from answermill.operators.audits import document_faults, fault_totals
from answermill.operators.pairs import QUESTION_KEY, select_pair_per_question
from answermill.operators.rewriting import OUTCOME_SCHEMA, RewriteOptions
from answermill.operators.siblings import sources
from answermill.plans.clean import write_cleaned
from answermill.plans.rewrite import rewrite_keys
from answermill.sources.pages import RawInput, parse_page_keys
from answermill.sources.store import NOT_FOUND_ERRORS, ObjectStore
from answermill.sources.tables import KeyedTable, Table
from answermill.streaming.feeds import create_foreach_batch_writer
from answermill.workspace import qualify_path, scratch_scope, stage

_BEST_POSTS_SCHEMA = "tag string, question_id bigint, kind string, answer_id bigint, title string, body string, link string"
_COUNT_COLUMNS = ("documents", "unreadable", "incomplete", "complete")


def keep_cleaned(
    store: ObjectStore, user: str, state: str, arrivals: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain one document per tag and question, matching a batch run over all pages so far.

    State holds only the best question item and the best answer item per question, so the two may arrive
    in any order and with any delay. Each micro-batch writes the documents for the questions it affects.
    A re-ingested page adds its posts but never retracts any; use `clean_changes` for stores whose pages change.
    """
    key = [*QUESTION_KEY, "kind"]
    version = ["answer_id", "title", "body", "link"]
    best_posts = KeyedTable(
        store.spark,
        f"{state}/best_posts",
        _BEST_POSTS_SCHEMA,
        key,
        version,
        sorted_by="question_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            raw = RawInput.parse(store.fetch(batch_df, null_if=NOT_FOUND_ERRORS))
            raw.quarantine(store)
            posts = raw.verbatim_posts.filter("question_id IS NOT NULL")
            best_posts.upsert(posts, batch_id)
            write_cleaned(
                select_pair_per_question(best_posts.read(posts.select(*QUESTION_KEY))),
                store,
                user,
            )

    return create_foreach_batch_writer(
        parse_page_keys(arrivals).filter("tag IS NOT NULL").select("object_key"),
        state,
        process_batch,
    )


class DocumentAudit:
    """Validates required fields in each incoming JSON file, recording totals and the object keys of failures."""

    def __init__(self, store: ObjectStore, state: str):
        self.store, self.state = store, state
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._batch_totals = Table(
            store.spark,
            f"{state}/totals",
            f"user_name string, tag string, {counts_ddl}",
        )
        self.failures = Table(
            store.spark, f"{state}/failures", "object_key string, lacks array<string>"
        )

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        """Build the stream writer, deduplicating object keys so that each file is counted once."""
        keys = arrivals.filter(is_json()).select("object_key").dropDuplicates()
        return create_foreach_batch_writer(
            document_faults(self.store.fetch(keys, null_if=NOT_FOUND_ERRORS)),
            self.state,
            self._record,
        )

    def totals(self) -> DataFrame:
        """Return the running totals per user and tag."""
        return (
            self._batch_totals.read()
            .groupBy("user_name", "tag")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            audit_results = stage(batch_df)
            self.failures.append(
                audit_results.filter("array_size(lacks) IS DISTINCT FROM 0"), batch_id
            )
            self._batch_totals.append(fault_totals(audit_results), batch_id)


class DocumentRewriter:
    """Submits each incoming source document without a rewrite to the model once. Incoming rewrites are skipped."""

    def __init__(
        self, store: ObjectStore, model: ChatModel, options: RewriteOptions, state: str
    ):
        if options.stop_after is not None:
            raise ValueError(
                "a stream offers each document once, so its batches cannot stop early"
            )
        self.store = store
        self.model = model
        self.options = options
        self.state = qualify_path(store.spark, state)
        self._work = Table(
            store.spark, f"{state}/work", "object_key string, output_key string"
        )
        self.outcomes = Table(store.spark, f"{state}/outcomes", OUTCOME_SCHEMA)

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        return create_foreach_batch_writer(
            sources(arrivals.select("object_key")).dropDuplicates(),
            self.state,
            self._rewrite,
        )

    def _rewrite(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            # Persist the pending keys before calling the model. Otherwise, documents finished by an interrupted
            # batch would no longer look pending on retry, and their outcomes would never be recorded.
            self._work.replace(self.store.absent(batch_df, "output_key"), batch_id)
            if not self.outcomes.has_batch(batch_id):
                receipts_path = f"{self.state}/receipts"
                result = rewrite_keys(
                    self.store,
                    self._work.read(),
                    self.model,
                    self.options,
                    receipts=receipts_path,
                )
                self.outcomes.append(result.outcomes, batch_id)
