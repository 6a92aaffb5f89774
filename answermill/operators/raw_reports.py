"""Data quality reports on the raw zone: what cleaning will keep, drop and duplicate, and what should be refetched.

`pages` comes from `parse_pages` and `posts` from `explode_items`. Reports compute counts from the posts without
building the pairs, and post text is never shuffled.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, inline, lit, try_validate_utf8

from answermill.functions import json_text
from answermill.functions.arrow import in_python
from answermill.functions.keys import document_key, fingerprint, tag_of
from answermill.layout import ANSWERS, CLEANED_ZONE, QUESTIONS, RAW_ZONE, subfolder
from answermill.operators.grouping import join_skewed, add_row_index
from answermill.operators.pairs import QUESTION_KEY
from answermill.sources.pages import parse_page_keys
from answermill.workspace import stage

_FIELD_COUNT = pa.struct(
    {"field_name": pa.string(), "json_type": pa.string(), "items": pa.int64()}
)
_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def summarize_questions(posts: DataFrame) -> DataFrame:
    """Count question and answer items and find the newest `answer_id` per tag and `question_id`, including null."""
    return posts.groupBy(*QUESTION_KEY).agg(
        expr(f"count_if(kind = '{QUESTIONS}') AS questions"),
        expr(f"count_if(kind = '{ANSWERS}') AS answers"),
        expr("max(answer_id) AS answer_id"),
    )


def get_answered_questions(posts: DataFrame) -> DataFrame:
    """Return the rows of `summarize_questions` for which cleaning writes a document."""
    return summarize_questions(posts).filter(
        "question_id IS NOT NULL AND questions > 0 AND answers > 0"
    )


def count_pages(pages: DataFrame) -> DataFrame:
    """Count question, answer and broken pages per tag. The question and answer counts include broken pages."""
    return (
        pages.filter("tag IS NOT NULL")
        .groupBy("tag")
        .agg(
            expr(f"count_if(kind = '{QUESTIONS}') AS question_pages"),
            expr(f"count_if(kind = '{ANSWERS}') AS answer_pages"),
            expr("count_if(verdict <> 'sound') AS broken_pages"),
        )
    )


def compute_run_counts(pages: DataFrame) -> DataFrame:
    """Count what cleaning reads, pairs, keeps and drops per tag. Empty pages are retained so one pass is enough."""
    items = pages.filter("tag IS NOT NULL").selectExpr(
        "tag", "kind", "verdict", "explode_outer(items) AS item"
    )
    per_question = items.groupBy("tag", "item.question_id").agg(
        expr("count_if(verdict <> 'sound') AS broken"),
        expr(f"count_if(item IS NOT NULL AND kind = '{QUESTIONS}') AS questions"),
        expr(f"count_if(item IS NOT NULL AND kind = '{ANSWERS}') AS answers"),
    )
    return (
        per_question.selectExpr(
            "*", "IF(question_id IS NULL, 0, questions * answers) AS pairs"
        )
        .groupBy("tag")
        .agg(
            expr("sum(broken) AS broken_pages"),
            expr("sum(questions) AS question_items"),
            expr("sum(answers) AS answer_items"),
            expr("sum(pairs) AS pair_count"),
            expr("count_if(pairs > 0) AS documents"),
            expr("sum(IF(pairs = 0, questions, 0)) AS unpaired_questions"),
            expr("sum(IF(pairs = 0, answers, 0)) AS unpaired_answers"),
        )
    )


def find_missing_pages(pages: DataFrame) -> DataFrame:
    """Return the expected page numbers that have no valid page, labeled "broken" or "absent".

    Each page implies its own page number, page 0 of both kinds and, if `has_more` is true, the next page number.
    """
    expected = pages.filter("tag IS NOT NULL").selectExpr(
        "tag",
        f"""inline(array(
                struct(kind, page_no, verdict),
                struct(kind, page_no + int(has_more <=> true) AS page_no, string(NULL) AS verdict),
                struct('{QUESTIONS}' AS kind, 0L AS page_no, string(NULL) AS verdict),
                struct('{ANSWERS}' AS kind, 0L AS page_no, string(NULL) AS verdict)))""",
    )
    page_counts = expected.groupBy("tag", "kind", "page_no").agg(
        expr("count(verdict) AS landed"), expr("count_if(verdict = 'sound') AS sound")
    )
    missing = page_counts.filter("sound = 0")
    return missing.selectExpr(
        "tag", "kind", "page_no", "IF(landed > 0, 'broken', 'absent') AS reason"
    )


def find_unpaired_posts(posts: DataFrame) -> DataFrame:
    """Return unpaired posts, labeled "null_id", "unanswered" or "orphan", and whether another tag has a match."""
    post_keys = stage(
        posts.select(
            "object_key", "item_index", "tag", "kind", "question_id", "answer_id"
        )
    )
    posts_with_id = post_keys.filter("question_id IS NOT NULL")
    summary = summarize_questions(posts_with_id)
    across_tags = summary.groupBy("question_id").agg(
        expr("sum(questions) > 0 AND sum(answers) > 0 AS partner_elsewhere")
    )
    unmatched_keys = (
        summary.filter("questions = 0 OR answers = 0")
        .selectExpr(*QUESTION_KEY, "IF(answers = 0, 'unanswered', 'orphan') AS reason")
        .join(across_tags, "question_id")
    )
    unmatched_posts = join_skewed(
        posts_with_id,
        unmatched_keys,
        QUESTION_KEY,
        spread_by=["object_key", "item_index"],
    )
    null_id_posts = post_keys.filter("question_id IS NULL").selectExpr(
        "*", "'null_id' AS reason", "false AS partner_elsewhere"
    )
    return null_id_posts.unionByName(unmatched_posts).drop("kind")


def find_superseded_answers(posts: DataFrame) -> DataFrame:
    """Return the distinct answers superseded by their question's newest answer, ranked from 2 by descending id."""
    ids = stage(
        posts.filter("question_id IS NOT NULL")
        .select(*QUESTION_KEY, "kind", "answer_id")
        .distinct()
    )
    latest = (
        get_answered_questions(ids)
        .filter("answers > 1")
        .selectExpr(*QUESTION_KEY, "answer_id AS kept_answer_id")
    )
    answers = ids.filter("answer_id IS NOT NULL").drop("kind")
    superseded = join_skewed(
        answers, latest, QUESTION_KEY, spread_by=["answer_id"]
    ).filter("answer_id < kept_answer_id")
    return add_row_index(superseded, QUESTION_KEY, [desc("answer_id")]).selectExpr(
        *QUESTION_KEY,
        "answer_id",
        "kept_answer_id",
        "row_index + 2 AS answer_rank",
        "group_size + 1 AS answer_count",
    )


def find_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Return the posts ingested more than once under a tag, with counts of copies, pages and distinct versions."""
    fingerprinted = posts.select(
        "tag",
        "kind",
        expr(f"IF(kind = '{QUESTIONS}', question_id, answer_id) AS post_id"),
        "object_key",
        fingerprint("question_id", "title", "link", "body").alias("version"),
    )
    return (
        fingerprinted.filter("post_id IS NOT NULL")
        .groupBy("tag", "kind", "post_id")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT object_key) AS page_count"),
            expr("count(DISTINCT version) AS versions"),
        )
        .filter("copies > 1")
    )


def compute_tag_overlap(posts: DataFrame) -> DataFrame:
    """For each pair of tags, count the questions with documents under both and how many have different answers.

    Questions are first counted by signature: their tags, and which of those tags share the same answer.
    Tag pairs are then generated per distinct signature rather than per question, with one result row per tag pair.
    """
    documents = stage(get_answered_questions(posts).select(*QUESTION_KEY, "answer_id"))
    tag_answers = expr(
        "sort_array(collect_list(struct(tag, struct(answer_id) AS answer))) AS filed"
    )
    signature = expr(
        "transform(filed, f -> struct(f.tag, array_position(filed.answer, f.answer) AS answer)) AS filing"
    )
    signature_counts = (
        documents.groupBy("question_id")
        .agg(tag_answers)
        .filter("size(filed) > 1")
        .groupBy(signature)
        .count()
    )
    overlaps = (
        signature_counts.selectExpr(
            "count", "filing", "posexplode(filing) AS (position, a)"
        )
        .selectExpr(
            "count", "a", "explode(slice(filing, position + 2, size(filing))) AS b"
        )
        .groupBy(expr("a.tag AS tag_a"), expr("b.tag AS tag_b"))
        .agg(
            expr("sum(count) AS shared_questions"),
            expr("sum(IF(a.answer = b.answer, 0, count)) AS different_answers"),
        )
    )
    document_counts = documents.groupBy("tag").count()
    return (
        overlaps.join(document_counts.toDF("tag_a", "documents_a"), "tag_a")
        .join(document_counts.toDF("tag_b", "documents_b"), "tag_b")
        .select(*overlaps.columns, "documents_a", "documents_b")
    )


def check_document_coverage(
    posts: DataFrame, stored_keys: DataFrame, user: str
) -> DataFrame:
    """Reconcile a user's cleaned documents with those expected from the posts: "present", "missing" or "leftover"."""
    expected = get_answered_questions(posts).select(
        document_key(user).alias("object_key"), lit(True).alias("expected")
    )
    key_pattern = (
        rf"\A{re.escape(subfolder(CLEANED_ZONE, user))}[^/]+/qa_pair_-?[0-9]+\.json\z"
    )
    found = stored_keys.filter(col("object_key").rlike(key_pattern)).selectExpr(
        "object_key", "true AS found"
    )
    status_expr = "CASE WHEN expected AND found THEN 'present' WHEN expected THEN 'missing' ELSE 'leftover' END AS status"
    return expected.join(found, "object_key", "full").select(
        "object_key", tag_of(), expr(status_expr)
    )


def profile_item_field_types(files: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Count items and pages per tag, kind, field and JSON type, without assuming a schema.

    Spark's schema inference merges conflicting field types, which hides the schema drift this report looks for.
    Each page is aggregated in the task that reads it, so only a few counts per page are passed downstream.
    """
    counts = in_python(
        _count_field_types, pa.list_(_FIELD_COUNT), try_validate_utf8("content")
    )
    per_page = (
        parse_page_keys(files, zone)
        .filter("tag IS NOT NULL")
        .select("tag", "kind", inline(counts))
    )
    return per_page.groupBy("tag", "kind", "field_name", "json_type").agg(
        expr("sum(items) AS item_count"), expr("count(*) AS page_count")
    )


def _count_field_types(text: str | None) -> list[tuple[str, str, int]]:
    try:
        page = json_text.decode(text)
    except ValueError:
        return []
    if not (isinstance(page, dict) and isinstance(page.get("items"), list)):
        return []
    objects = (item for item in page["items"] if isinstance(item, dict))
    counts = Counter(
        (name, _json_type(value)) for item in objects for name, value in item.items()
    )
    return [
        (json_text.printable(name), json_type, count)
        for (name, json_type), count in counts.items()
    ]


def _json_type(value: object) -> str:
    if isinstance(value, json_text.JsonNumber):
        return "integer" if value.is_integer else "float"
    return _JSON_TYPE_NAMES[type(value)]
