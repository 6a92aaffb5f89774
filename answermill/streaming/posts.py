"""Ingest and pair fetched posts incrementally. Questions and answers may arrive in any order and arbitrarily late.

Neither job uses a stream-stream join. Without a watermark it would hold every body in the state store and put all
answers to a popular question in one partition, and it cannot retract rows. Instead, posts are stored in Parquet
tables sorted by id. Each micro-batch reads only the id ranges it touches, and joins only the rows it adds
or affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from answermill.layout import ANSWERS, QUESTIONS
from answermill.operators.fetches import (
    filter_answers_by_questions,
    explode_by_tags,
    filter_by_tags,
    get_latest_fetches,
)
from answermill.operators.grouping import join_skewed, keep_max_per_key, split_by_keys
from answermill.sources.snapshot import SCHEMAS
from answermill.sources.tables import KeyedTable, Table, overwrite_partitions
from answermill.streaming.feeds import create_foreach_batch_writer
from answermill.workspace import scratch_scope, stage

_IS_QUESTION = f"kind = '{QUESTIONS}'"
_IS_ANSWER = f"kind = '{ANSWERS}'"

_QUESTION_STATE_SCHEMA = (
    "question_id bigint, fetched_at timestamp, title string, body string"
)
_ANSWER_STATE_SCHEMA = (
    "answer_id bigint, fetched_at timestamp, question_id bigint, body string"
)
_LINK_STATE_SCHEMA = "question_id bigint, answer_id bigint"
_PAIR_STATE_SCHEMA = (
    "answer_id bigint, question_id bigint, title string, question_body string, answer_body string, "
    "is_paired boolean, batch_id bigint"
)


def _union_post_streams(questions: DataFrame, answers: DataFrame) -> DataFrame:
    questions = questions.withColumn("kind", lit(QUESTIONS))
    answers = answers.withColumn("kind", lit(ANSWERS))
    return questions.unionByName(answers, allowMissingColumns=True)


def _post_schema(extra_fields: str) -> StructType:
    """Return the merged question and answer schema, followed by `extra_fields`."""
    combined = StructType.fromDDL(
        f"{SCHEMAS['question_posts']}, {SCHEMAS['answer_posts']}, {extra_fields}"
    )
    return StructType(list({field.name: field for field in combined}.values()))


class PostLanding:
    """Appends each fetch once per tag to a table partitioned by tag, kind and batch.

    An answer is written under a tag in the first micro-batch by which both the answer and a fetch of its question
    with that tag have arrived.
    """

    def __init__(self, spark: SparkSession, state: str, tags: str | Sequence[str]):
        self.spark = spark
        self.state = state
        self.tags = tags
        self._filed = Table(
            spark,
            f"{state}/filed",
            "question_id bigint, tag string, batch_id bigint",
            "question_id",
        )
        self._answers = Table(
            spark,
            f"{state}/answers",
            _post_schema("kind string, batch_id bigint"),
            "question_id",
        )
        self._landed = f"{state}/landed"

    def writer(self, questions: DataFrame, answers: DataFrame) -> DataStreamWriter:
        posts = _union_post_streams(
            filter_by_tags(questions, self.tags),
            answers.filter("question_id IS NOT NULL"),
        )
        return create_foreach_batch_writer(
            posts.dropDuplicates(["question_id", "answer_id", "fetched_at"]),
            self.state,
            self._land,
        )

    def read(self) -> DataFrame:
        """Return the ingested posts with all of their original fields."""
        return self.spark.read.schema(
            _post_schema("tag string, kind string, batch_id bigint")
        ).parquet(self._landed)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            posts = stage(batch_df.withColumn("batch_id", lit(batch_id)))
            questions = explode_by_tags(posts.filter(_IS_QUESTION), self.tags)
            answers = posts.filter(_IS_ANSWER)
            self._filed.append(questions, batch_id)
            self._answers.append(answers, batch_id)

            question_tags = (
                self._filed.read(near=posts)
                .groupBy("question_id", "tag")
                .agg(F.min("batch_id").alias("since"))
            )
            buffered_answers = self._answers.read(near=questions).filter(
                col("batch_id") < batch_id
            )
            newly_matched = filter_answers_by_questions(
                buffered_answers, question_tags.filter(col("since") == batch_id), "tag"
            )
            output_df = questions.unionByName(
                filter_answers_by_questions(answers, question_tags, "tag")
            )
            output_df = output_df.unionByName(
                newly_matched, allowMissingColumns=True
            ).withColumn("batch_id", lit(batch_id))
            overwrite_partitions(output_df, self._landed, "tag", "kind", "batch_id")


class CurrentPairs:
    """Maintains a table joining each answer's latest fetch to the latest fetch of its current question.

    Changes are detected from ids and timestamps alone. Text columns are shuffled only to insert or update a pair.
    """

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state = spark, state

        def create_state_table(
            name: str, schema: str, id_column: str, version_column: str
        ) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{state}/{name}",
                schema,
                [id_column],
                [version_column],
                sorted_by=id_column,
            )

        self._questions = create_state_table(
            "questions", _QUESTION_STATE_SCHEMA, "question_id", "fetched_at"
        )
        self._answers = create_state_table(
            "answers", _ANSWER_STATE_SCHEMA, "answer_id", "fetched_at"
        )
        self._pairs = create_state_table(
            "pairs", _PAIR_STATE_SCHEMA, "answer_id", "batch_id"
        )
        self._links = Table(
            spark, f"{state}/links", _LINK_STATE_SCHEMA, sorted_by="question_id"
        )

    def writer(self, questions: DataFrame, answers: DataFrame) -> DataStreamWriter:
        columns = ("kind", "question_id", "answer_id", "fetched_at", "title", "body")
        return create_foreach_batch_writer(
            _union_post_streams(questions, answers).select(*columns),
            self.state,
            self._update,
        )

    def read(self) -> DataFrame:
        versions = self._pairs.versions()
        is_replaced = expr(
            "min(IF(is_paired, batch_id, NULL)) < max(batch_id) AS is_replaced"
        )
        replaced_ids = (
            versions.groupBy("answer_id")
            .agg(is_replaced)
            .filter("is_replaced")
            .select("answer_id")
        )
        changed, unchanged = split_by_keys(versions, replaced_ids)
        current = keep_max_per_key(changed, ["answer_id"], ["batch_id"]).unionByName(
            unchanged
        )
        return current.filter("is_paired").drop("is_paired", "batch_id")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            post_keys = stage(batch_df.select("kind", "question_id", "answer_id"))
            question_keys = post_keys.filter(_IS_QUESTION)
            answer_keys = post_keys.filter(_IS_ANSWER)
            self._questions.append(batch_df.filter(_IS_QUESTION), batch_id)
            self._answers.append(batch_df.filter(_IS_ANSWER), batch_id)
            self._links.append(answer_keys, batch_id)

            # Recompute pairs for this batch's answers and for any answer ever linked to one of its questions.
            affected_ids = filter_answers_by_questions(
                self._links.read(near=question_keys), question_keys
            ).select("answer_id")
            pairs = self._pairs_of(
                stage(affected_ids.union(answer_keys.select("answer_id")))
            )
            self._pairs.append(pairs.withColumn("batch_id", lit(batch_id)), batch_id)

    def _pairs_of(self, answer_ids: DataFrame) -> DataFrame:
        """Return the current row for each given answer. May also include current pairs for a few other answers."""
        answers = self._answers.versions(near=answer_ids)
        links = answers.drop("body").join(
            answer_ids.distinct(), "answer_id", "left_semi"
        )
        links = stage(get_latest_fetches(links, "answer_id").drop("fetched_at"))
        questions = self._questions.versions(near=links)
        known_questions = questions.selectExpr(
            "question_id", "true AS is_paired"
        ).distinct()
        question_stats = stage(
            links.groupBy("question_id")
            .count()
            .join(known_questions, "question_id", "left")
        )
        answer_counts = question_stats.drop("is_paired")
        links = stage(
            join_skewed(
                links,
                question_stats.drop("count"),
                ["question_id"],
                ["answer_id"],
                "left",
                answer_counts,
            )
        )

        def get_latest_texts(
            fetches: DataFrame, id_column: str, body_alias: str
        ) -> DataFrame:
            matched, _ = split_by_keys(
                fetches, links.filter("is_paired").select(id_column)
            )
            return (
                get_latest_fetches(matched, id_column)
                .drop("fetched_at")
                .withColumnRenamed("body", body_alias)
            )

        join_inputs = get_latest_texts(
            answers, "answer_id", "answer_body"
        ), get_latest_texts(questions, "question_id", "question_body")
        pairs = join_skewed(
            *join_inputs, ["question_id"], ["answer_id"], sizes=answer_counts
        ).withColumn("is_paired", lit(True))
        # Emit a tombstone for each answer with no known question, superseding any previous pair.
        return pairs.unionByName(
            links.filter("is_paired IS NULL"), allowMissingColumns=True
        )
