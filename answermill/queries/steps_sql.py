"""DuckDB queries for the expected output of each individual pipeline step."""

from answermill.queries.cleaning_sql import KEYED_TEXT, PAIR_INDEX
from answermill.queries.shared_sql import (
    CALLS_CTE,
    DOCUMENT_KEY,
    IS_JSON,
    IS_OUTPUT,
    IS_SOURCE,
    SIBLING_KEY,
    DEFAULT_TAGS,
    WITH_DOCUMENTS,
    WITH_FETCHES,
    WITH_POSTS,
    WITH_STORED,
    flat_document_sql,
    trim_sql,
)

TAG_PAGES = f"{WITH_POSTS} SELECT object_key, tag, kind, page_no FROM pages WHERE tag IN {DEFAULT_TAGS}"

SOUND_PAGES = f"""{WITH_POSTS}
SELECT object_key, tag, kind, page_no, item_count, has_more FROM pages WHERE verdict = 'sound'
"""

LANDED_PAGES = f"""{WITH_FETCHES}
SELECT tag, kind, page_no, count(*) AS item_count, page_no < max(page_no) OVER (PARTITION BY tag, kind) AS has_more
FROM (SELECT tag, kind, (row_number() OVER (PARTITION BY tag, kind) - 1) // 100 AS page_no FROM landed)
GROUP BY tag, kind, page_no
"""

STORED_LISTING = "SELECT object_key, strlen(content) AS size_bytes FROM stored_objects"

STORED_DOCUMENTS = f"SELECT object_key, content FROM stored_objects WHERE {IS_JSON}"

KEYED_FILES = f"{WITH_DOCUMENTS} SELECT {DOCUMENT_KEY} AS object_key, {KEYED_TEXT} AS content FROM documents"

RAW_QUESTIONS = f"""{WITH_POSTS}
SELECT tag, question_id, title, link, body AS question_body FROM posts WHERE kind = 'questions'
"""

RAW_ANSWERS = f"{WITH_POSTS} SELECT tag, question_id, answer_id, body AS answer_body FROM posts WHERE kind = 'answers'"

ALL_PAIRS = f"{WITH_DOCUMENTS} SELECT tag, question_id, answer_id, answer_body, title, link, question_body FROM pairs"

KEYED_PAIRS = (
    f"{WITH_DOCUMENTS} SELECT question_id, title, question_body, answer_body FROM pairs"
)

CONTRACT_PAIRS = f"""{WITH_DOCUMENTS}
SELECT question_id, question_body AS question, title, link, answer_id, answer_body AS answer FROM pairs
"""

PAIR_NUMBERS = f"{WITH_DOCUMENTS} SELECT tag, {PAIR_INDEX} AS pair_index, question_id, answer_id FROM pairs"

NEWEST_PAIRS = f"{WITH_DOCUMENTS} SELECT * EXCLUDE (landed_at) FROM documents"

COMBINED_TAGS = f"{NEWEST_PAIRS} WHERE tag IN {DEFAULT_TAGS}"

DOCUMENT_KEYS = f"{WITH_DOCUMENTS} SELECT tag, question_id, {DOCUMENT_KEY} AS object_key FROM documents"

_CONTRACT_TEXT = flat_document_sql(
    question_id="question_id",
    question="question_body",
    title="title",
    link="link",
    answer_id="answer_id",
    answer="answer_body",
)

DOCUMENT_TEXTS = f"{WITH_DOCUMENTS} SELECT tag, question_id, {_CONTRACT_TEXT} AS content FROM documents"

JSON_VALIDITY = f"""{WITH_STORED}
SELECT object_key, value IS NOT NULL AS is_valid, if(is_object, len(json_keys(value)), NULL)::INTEGER AS member_count
FROM stored
"""

TAGGED_QUESTIONS = f"SELECT question_id, fetched_at, title FROM question_posts WHERE list_has_any(tags, {DEFAULT_TAGS})"

ANSWERS_TO_TAGGED_QUESTIONS = f"""
SELECT question_id, answer_id, fetched_at, body FROM answer_posts SEMI JOIN ({TAGGED_QUESTIONS}) USING (question_id)
"""

FIRST_LISTING_PAGE = (
    "SELECT object_key FROM stored_objects ORDER BY object_key LIMIT 1000"
)

SOURCE_SIBLINGS = f"SELECT object_key, {SIBLING_KEY} AS output_key FROM stored_objects WHERE {IS_SOURCE}"

SOURCE_KEYS = f"SELECT object_key FROM stored_objects WHERE {IS_SOURCE}"

OUTPUT_KEYS = f"SELECT object_key AS output_key FROM stored_objects WHERE {IS_OUTPUT}"

PENDING_IN_STORE = f"{WITH_STORED} SELECT object_key, output_key FROM pending"

_WITHOUT_OUTER_FENCE = f"regexp_replace(regexp_replace({trim_sql('reply')}, '^```(json)?', ''), '```$', '')"

UNFENCED_REPLIES = f"""
SELECT DISTINCT call_id, {trim_sql(_WITHOUT_OUTER_FENCE)} AS payload FROM model_calls WHERE error_kind IS NULL
"""

USABLE_REPLIES = f"""WITH {CALLS_CTE}
SELECT call_id, object_key, payload FROM calls WHERE error_kind IS NULL AND verdict = 'usable'
"""
