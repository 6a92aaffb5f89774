"""Paginate fetched posts into raw JSON pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    format_string,
    lit,
    struct,
    to_json,
    xxhash64,
)

from answermill.layout import ANSWERS, QUESTIONS
from answermill.operators.fetches import filter_answers_by_questions, explode_by_tags
from answermill.operators.grouping import add_row_index

PAGE_SIZE = 100
EMPTY_PAGE = '{"items": [], "has_more": false}'

_ITEM_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_landing_items(
    questions: DataFrame, answers: DataFrame, tags: str | Sequence[str]
) -> DataFrame:
    """Serialize all fields of each post to a JSON `item`, with one row per destination `tag` and `kind`."""

    def serialize_posts(
        posts: DataFrame, kind: str, id_column: str, fields: Sequence[str]
    ) -> DataFrame:
        item = to_json(struct(*fields), _ITEM_OPTIONS).alias("item")
        return posts.select(
            "tag",
            lit(kind).alias("kind"),
            col(id_column).alias("post_id"),
            "fetched_at",
            item,
        )

    tagged = explode_by_tags(questions, tags)
    answer_items = serialize_posts(
        filter_answers_by_questions(answers, tagged, "tag"),
        ANSWERS,
        "answer_id",
        answers.columns,
    )
    return serialize_posts(
        tagged, QUESTIONS, "question_id", questions.columns
    ).unionByName(answer_items)


def paginate_items(
    items: DataFrame, zone: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build pages (`object_key`, `content`) of at most `page_size` items, numbered consecutively per tag and kind.

    Items are assigned to pages by post id and fetch time, so the result does not depend on input partitioning.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    paged = add_row_index(
        items, ["tag", "kind"], ["post_id", "fetched_at", xxhash64("item")]
    ).selectExpr(
        "*",
        f"row_index div {page_size} AS page_no",
        f"(page_no + 1) * {page_size} < group_size AS has_more",
    )
    pages = paged.groupBy("tag", "kind", "page_no", "has_more").agg(
        expr("sort_array(collect_list(item)) AS items")
    )
    content = format_string(
        '{"items": [%s], "has_more": %s}', array_join("items", ",\n"), "has_more"
    )
    return pages.select(
        _build_page_key(zone).alias("object_key"), content.alias("content")
    )


def _build_page_key(zone: str) -> Column:
    relative_path = expr(
        "concat(tag, '/', kind, IF(page_no = 0, '', format_string('-%05d', page_no)), '.json')"
    )
    return concat(lit(zone), relative_path)
