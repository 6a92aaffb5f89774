"""Assign an index or a name to every question-answer pair without sorting the pairs.

The many-to-many join multiplies rows, so each side is prepared first. Duplicate items are collapsed into one *version*
with a copy count. A pair's label is then computed from its two versions, and the join that produces the pairs runs
last, so the joined text is never sampled, sorted or materialized in an intermediate step.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, count, expr, struct, when

from answermill.functions.keys import fingerprint
from answermill.layout import ANSWERS
from answermill.operators.grouping import join_many_to_many, join_skewed, add_row_index
from answermill.operators.pairs import QUESTION_KEY
from answermill.workspace import stage

_PAIR_COLUMNS = (
    "tag",
    "question_id",
    "answer_id",
    "title",
    "question_body",
    "answer_body",
)
_POST_KEY_COLUMNS = ("tag", "kind", "question_id", "answer_id")

# Each join input row represents at most this many copies, so heavily duplicated versions can be spread across tasks.
_COPIES_PER_ROW = 16


def number_pairs(posts: DataFrame) -> DataFrame:
    """Return every pair with a zero-based `pair_index` within its tag, ordered by ids and then text, nulls first.

    Only ids and counts are range-partitioned. Text is compared only between versions of the same post.
    """
    window = Window.partitionBy(*_POST_KEY_COLUMNS)
    prior_copies = F.sum("copies").over(window.orderBy("title", "body")) - col("copies")
    versions = stage(
        _count_post_versions(posts).withColumns(
            {"earlier": prior_copies, "items": F.sum("copies").over(window)}
        )
    )
    questions, answers, sizes = _prepare_join_inputs(versions)

    # A block holds all pairs for one answer id. Wrapping the id in a struct makes the join key null-safe.
    answers = answers.withColumn("answer", struct("answer_id"))
    question_counts = questions.filter("earlier = 0").selectExpr(
        *QUESTION_KEY, "items AS asked"
    )
    blocks = join_skewed(
        answers.filter("earlier = 0"),
        question_counts,
        QUESTION_KEY,
        ["answer"],
        sizes=sizes,
    )
    blocks = blocks.selectExpr(*QUESTION_KEY, "answer", "asked * items AS pairs")
    block_offsets = add_row_index(
        blocks, ["tag"], ["question_id", "answer"], weight="pairs"
    )

    index_expr = "row_index + question.earlier * answer.items + answer.earlier * question.copies + copy_no"
    indexed_answers = answers.join(block_offsets, [*QUESTION_KEY, "answer"])
    return _pair_versions(questions, indexed_answers, sizes, "row_index").selectExpr(
        *_PAIR_COLUMNS, f"{index_expr} AS pair_index"
    )


def name_pairs(posts: DataFrame) -> DataFrame:
    """Return every pair with a `pair_name` made of its fingerprint and its index among identical pairs.

    Names are deterministic and independent of an item's source page, so a rerun writes to the same names.
    """
    pairs = _pair_versions(*_prepare_join_inputs(stage(_count_post_versions(posts))))
    return pairs.select(
        *_PAIR_COLUMNS,
        concat_ws("-", fingerprint(*_PAIR_COLUMNS), "copy_no").alias("pair_name"),
    )


def _count_post_versions(posts: DataFrame) -> DataFrame:
    return (
        posts.filter("question_id IS NOT NULL")
        .groupBy(*_POST_KEY_COLUMNS, "title", "body")
        .agg(count("*").alias("copies"))
    )


def _prepare_join_inputs(versions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the question versions, the answer versions, and each side's join input row count per question."""
    is_answer = col("kind") == ANSWERS
    row_count = ceil(col("copies") / _COPIES_PER_ROW)
    counts = F.sum(when(is_answer, row_count).otherwise(0)).alias("left_rows"), F.sum(
        row_count
    ).alias("count")
    sizes = (
        versions.groupBy(*QUESTION_KEY)
        .agg(*counts)
        .withColumn("right_rows", expr("count - left_rows"))
    )
    return versions.filter(~is_answer), versions.filter(is_answer), sizes


def _pair_versions(
    questions: DataFrame, answers: DataFrame, sizes: DataFrame, *extra_answer_cols: str
) -> DataFrame:
    """Return every pair, with `question` and `answer` version structs and a `copy_no` index among identical pairs."""

    def explode_copy_ranges(df: DataFrame, alias: str, *extra_cols: str) -> DataFrame:
        ranges = df.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_ROW})) AS first"
        )
        ranges = ranges.withColumn(
            "last", expr(f"least(first + {_COPIES_PER_ROW}, copies) - 1")
        )
        return ranges.select(
            *QUESTION_KEY,
            *extra_cols,
            struct(*ranges.drop(*QUESTION_KEY, "kind", *extra_cols).columns).alias(
                alias
            ),
        )

    join_inputs = explode_copy_ranges(
        answers, "answer", *extra_answer_cols
    ), explode_copy_ranges(questions, "question")
    pairs = (
        join_many_to_many(*join_inputs, QUESTION_KEY, ["answer"], ["question"], sizes)
        .withColumn(
            "question_copy", expr("explode(sequence(question.first, question.last))")
        )
        .withColumn("answer_copy", expr("explode(sequence(answer.first, answer.last))"))
    )
    return pairs.selectExpr(
        *(
            "*",
            "answer.answer_id",
            "question.title",
            "question.body AS question_body",
            "answer.body AS answer_body",
        ),
        "answer_copy * question.copies + question_copy AS copy_no",
    )
