"""DuckDB reference SQL for the ingestion queries."""

from answermill.queries.shared_sql import WITH_FETCHES

INGEST_RAW_POSTS = f"""{WITH_FETCHES}
SELECT tag, kind, question_id, answer_id, fetched_at, title, body FROM landed
"""

INGEST_CLEAN_CHECK = f"""{WITH_FETCHES}, documents AS (
    SELECT tag, question_id, q.body AS question, title, link, answer_id, a.body AS answer
    FROM filed q JOIN answer_posts a USING (question_id)
    QUALIFY row_number() OVER (PARTITION BY tag, question_id
                               ORDER BY answer_id DESC, q.fetched_at DESC, a.fetched_at DESC) = 1
)
SELECT *, count(*) OVER (PARTITION BY tag) > 1 AS tag_passed FROM documents
"""

MERGE_REFETCHED_POSTS = f"""{WITH_FETCHES}
SELECT 'questions' AS kind, question_id AS post_id, question_id, fetched_at, title, body, score FROM questions
UNION ALL
SELECT 'answers', answer_id, question_id, fetched_at, NULL, body, score FROM answers
"""

SELECT_POSTS_BY_TAGS = """
WITH selected AS (
    SELECT DISTINCT request_id, question_id
    FROM tag_requests r JOIN question_posts q ON list_has_any(q.tags, r.tags)
    WHERE match_all IS NOT TRUE OR list_has_all(q.tags, r.tags)
)
SELECT request_id, 'questions' AS kind, question_id AS post_id FROM selected
UNION
SELECT request_id, 'answers', answer_id FROM selected JOIN answer_posts USING (question_id)
"""

# Exact values of the counts that `approx_tag_volumes` estimates.
EXACT_TAG_VOLUMES = """
SELECT tag, count(DISTINCT question_id) AS question_count, count(DISTINCT answer_id) AS answer_count
FROM (SELECT question_id, unnest(tags) AS tag FROM question_posts) LEFT JOIN answer_posts USING (question_id)
WHERE tag IS NOT NULL
GROUP BY tag
"""
