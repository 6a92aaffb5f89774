"""Filter and join raw posts from the site, which have one row per fetch and a `tags` array on each question."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_size,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from answermill.functions.sketches import estimated_distinct
from answermill.layout import ANSWERS, QUESTIONS, Tags, resolve_tags
from answermill.operators.grouping import SortColumns, join_skewed, keep_max_per_key
from answermill.workspace import stage


def get_latest_fetches(posts: DataFrame, id_col: str) -> DataFrame:
    """Return the entire row with the latest `fetched_at` for each post."""
    return keep_max_per_key(posts, [id_col], ["fetched_at"])


def filter_by_tags(
    questions: DataFrame, tags: str | Sequence[str], match_all: bool = False
) -> DataFrame:
    """Keep rows whose `tags` contain any of the requested tags, or all of them if `match_all` is set."""
    requested_tags = resolve_tags(tags)
    match_count = array_size(
        array_intersect("tags", lit(requested_tags).cast("array<string>"))
    )
    return questions.filter(
        match_count >= (max(len(requested_tags), 1) if match_all else 1)
    )


def explode_by_tags(questions: DataFrame, tags: Tags) -> DataFrame:
    """Explode each row into one row per matching `tag`. If `tags` is None, all tags match."""
    requested_tags = (
        array_compact("tags")
        if tags is None
        else lit(resolve_tags(tags)).cast("array<string>")
    )
    return questions.withColumn("tag", explode(array_intersect("tags", requested_tags)))


def filter_answers_by_questions(
    answers: DataFrame, questions: DataFrame, *label_cols: str
) -> DataFrame:
    """Return the answer rows for the given questions, once each or once per distinct value of `label_cols`."""
    question_keys = questions.select("question_id", *label_cols).distinct()
    # Include the partition ID in the salt, since nothing else distinguishes exact duplicate rows.
    return join_skewed(
        answers,
        question_keys,
        ["question_id"],
        spread_by=["answer_id", spark_partition_id()],
    )


def select_for_requests(
    requests: DataFrame, questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return the IDs of the matching questions and their answers for each request (`tags`, `match_all`).

    A question matches if any single fetch of it satisfies the request.
    """
    request_tags = requests.selectExpr(
        "request_id", "match_all", "array_distinct(array_compact(tags)) AS tags"
    ).selectExpr(
        "request_id", "IF(match_all, size(tags), 1) AS needed", "explode(tags) AS tag"
    )
    question_tags = questions.selectExpr(
        "question_id", "fetched_at", "explode(tags) AS tag"
    ).distinct()
    matches = join_skewed(
        question_tags, request_tags, ["tag"], spread_by=["question_id"]
    )
    match_counts = matches.groupBy(
        "request_id", "needed", "question_id", "fetched_at"
    ).count()
    matched_questions = stage(
        match_counts.filter("count >= needed")
        .select("request_id", "question_id")
        .distinct()
    )

    matched_answers = filter_answers_by_questions(
        answers.select("answer_id", "question_id"), matched_questions, "request_id"
    )
    return matched_questions.selectExpr(
        "request_id", f"'{QUESTIONS}' AS kind", "question_id AS post_id"
    ).unionByName(
        matched_answers.selectExpr(
            "request_id", f"'{ANSWERS}' AS kind", "answer_id AS post_id"
        ).distinct()
    )


def estimate_tag_volumes(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Estimate how many distinct questions and answers would be ingested for each tag in use."""
    question_tags = questions.selectExpr("question_id", "explode(tags) AS tag").filter(
        "tag IS NOT NULL"
    )
    answer_tags = filter_answers_by_questions(
        answers.select("answer_id", "question_id"), question_tags, "tag"
    )
    return (
        question_tags.unionByName(
            answer_tags.drop("question_id"), allowMissingColumns=True
        )
        .groupBy("tag")
        .agg(
            estimated_distinct("question_id").alias("question_count"),
            estimated_distinct("answer_id").alias("answer_count"),
        )
    )


def order_by_accepted_then_votes() -> SortColumns:
    """Return sort columns that rank answers by accepted status, then by score."""
    return [expr("is_accepted <=> true"), "score"]


def build_best_answer_pairs(
    questions: DataFrame, answers: DataFrame, tags: Tags, answer_order: SortColumns
) -> DataFrame:
    """Build one question-answer pair per tag and answered question, using each post's latest fetch.

    The best answer is the highest by `answer_order`, with ties going to the newest (highest `answer_id`). Both sides
    are reduced to one row per question before the join.
    """
    latest_answers = get_latest_fetches(answers, "answer_id").filter(
        "question_id IS NOT NULL"
    )
    rank = struct(*answer_order, "answer_id").alias("rank")
    ranked_answers = latest_answers.select(
        "question_id", "answer_id", col("body").alias("answer_body"), rank
    )
    latest_questions = get_latest_fetches(
        questions.select("question_id", "fetched_at", "tags", "title", "link", "body"),
        "question_id",
    )
    latest_questions = (
        latest_questions if tags is None else filter_by_tags(latest_questions, tags)
    )
    pairs = latest_questions.join(
        keep_max_per_key(ranked_answers, ["question_id"], ["rank"]), "question_id"
    )
    return explode_by_tags(pairs, tags).selectExpr(
        "tag",
        "question_id",
        "title",
        "link",
        "body AS question_body",
        "answer_id",
        "answer_body",
    )
