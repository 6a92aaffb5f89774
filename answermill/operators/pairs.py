"""Join questions to their answers and convert the pairs to documents.

The input is a posts DataFrame from `explode_items`. A question and an answer match if they have the
same tag and the same non-null `question_id`; text passes through unchanged.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from answermill.functions.strict_json import read_members
from answermill.layout import ANSWERS, QUESTIONS, DOCUMENT_SCHEMAS
from answermill.operators.grouping import SortColumns, join_many_to_many

QUESTION_KEY = ("tag", "question_id")

# The newest answer has the highest answer_id.
NEWEST_ANSWER = ("answer_id",)

# Maps document fields to their source columns where the names differ.
_COLUMN_ALIASES = {"question": "question_body", "answer": "answer_body"}


def project_questions(posts: DataFrame) -> DataFrame:
    """Select the question posts. `question_origin` distinguishes duplicate items."""
    return posts.filter(f"kind = '{QUESTIONS}'").selectExpr(
        *QUESTION_KEY,
        "title",
        "link",
        "body AS question_body",
        "xxhash64(object_key, item_index) AS question_origin",
    )


def project_answers(posts: DataFrame) -> DataFrame:
    """Select the answer posts. `answer_origin` distinguishes duplicate items."""
    return posts.filter(f"kind = '{ANSWERS}'").selectExpr(
        *QUESTION_KEY,
        "answer_id",
        "body AS answer_body",
        "xxhash64(object_key, item_index) AS answer_origin",
    )


def pair_posts(posts: DataFrame) -> DataFrame:
    """Join each answer to every matching question item, dropping unmatched posts."""
    answers = project_answers(posts)
    questions = project_questions(posts)
    return join_many_to_many(
        answers, questions, QUESTION_KEY, ["answer_origin"], ["question_origin"]
    )


def select_pair_per_question(
    posts: DataFrame,
    answer_order: SortColumns = NEWEST_ANSWER,
    question_order: SortColumns = (),
) -> DataFrame:
    """Return one pair per tag and answered question, using the question and answer items that sort highest.

    The orderings refer to columns of `posts`; text breaks any remaining ties, with nulls lowest. Selecting from each
    side gives the same result as selecting from all pairs, so this needs one aggregation and no join. In a streaming
    query, a question's row is updated whenever one of its posts arrives.
    """

    def select_top_post(kind: str, order_by: SortColumns, *fields: str) -> Column:
        rank_columns = [struct(*order_by).alias("rank")] if order_by else []
        return F.max(when(expr(f"kind = '{kind}'"), struct(*rank_columns, *fields)))

    top_posts = (
        posts.filter("question_id IS NOT NULL")
        .groupBy(*QUESTION_KEY)
        .agg(
            select_top_post(QUESTIONS, question_order, "title", "body", "link").alias(
                "question"
            ),
            select_top_post(ANSWERS, answer_order, "answer_id", "body").alias("answer"),
        )
    )
    return top_posts.filter("question IS NOT NULL AND answer IS NOT NULL").selectExpr(
        *QUESTION_KEY,
        "question.title",
        "question.link",
        "question.body AS question_body",
        "answer.answer_id",
        "answer.body AS answer_body",
    )


def document(shape: str) -> Column:
    """Build a "keyed", "anonymous" or "contract" document struct from a pair's columns."""
    if shape not in DOCUMENT_SCHEMAS:
        raise ValueError(
            f"unknown shape {shape!r}; choose from {', '.join(DOCUMENT_SCHEMAS)}"
        )
    return expr(
        f"struct({', '.join(f'{_COLUMN_ALIASES.get(name, name)} AS {name}' for name in DOCUMENT_SCHEMAS[shape])})"
    )


def parse_document_fields(files: DataFrame, shape: str) -> DataFrame:
    """Parse each file's `content` with the document schema for `shape` and append the fields as columns."""
    schema = ", ".join(
        f"{name} {'bigint' if name.endswith('_id') else 'string'}"
        for name in DOCUMENT_SCHEMAS[shape]
    )
    return files.select("*", inline(array(read_members("content", schema))))


def union_tags(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-tag corpora into one DataFrame. A question with multiple tags is not deduplicated across them."""
    tagged_dfs = [df.withColumn("tag", lit(tag)) for tag, df in corpora.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
