"""DuckDB reference SQL for the raw page checks and reports."""

from answermill.queries.shared_sql import DOCUMENT_KEY, TAG, WITH_DOCUMENTS, WITH_POSTS

VALIDATE_RAW_FILES = f"""{WITH_POSTS}
SELECT object_key, tag, kind, verdict, item_count, null_count FROM pages
"""

FLATTEN_RAW_POSTS = f"""{WITH_POSTS}
SELECT object_key, item_index, tag, kind, question_id, answer_id, title, link, body FROM posts
"""

INFER_ITEM_SCHEMA = f"""{WITH_POSTS}, fields AS (
    SELECT object_key, tag, kind, unnest(json_keys(item)) AS field_name, unnest(json_extract(item, '$.*')) AS value
    FROM elements WHERE json_type(item) = 'OBJECT'
)
SELECT tag, kind, field_name,
       CASE WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'float'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type,
       count(*) AS item_count, count(DISTINCT object_key) AS page_count
FROM fields GROUP BY ALL
"""

CLEAN_RUN_COUNTS = f"""{WITH_DOCUMENTS}, alone AS (
    SELECT * FROM posts ANTI JOIN documents USING (tag, question_id)
)
SELECT tag, count(*) FILTER (verdict <> 'sound') AS broken_pages,
       (SELECT count(*) FROM posts WHERE tag = pages.tag AND kind = 'questions') AS question_items,
       (SELECT count(*) FROM posts WHERE tag = pages.tag AND kind = 'answers') AS answer_items,
       (SELECT count(*) FROM pairs WHERE tag = pages.tag) AS pair_count,
       (SELECT count(*) FROM documents WHERE tag = pages.tag) AS documents,
       (SELECT count(*) FROM alone WHERE tag = pages.tag AND kind = 'questions') AS unpaired_questions,
       (SELECT count(*) FROM alone WHERE tag = pages.tag AND kind = 'answers') AS unpaired_answers
FROM pages WHERE tag IS NOT NULL GROUP BY tag
"""

PAGES_TO_FETCH_AGAIN = f"""{WITH_POSTS}, expected AS (
    SELECT tag, unnest(['questions', 'answers']) AS kind, 0 AS page_no FROM pages
    UNION SELECT tag, kind, page_no FROM pages
    UNION SELECT tag, kind, page_no + 1 FROM pages WHERE has_more
)
SELECT tag, kind, page_no, if(count(verdict) > 0, 'broken', 'absent') AS reason
FROM expected LEFT JOIN pages USING (tag, kind, page_no)
WHERE tag IS NOT NULL
GROUP BY tag, kind, page_no HAVING count(*) FILTER (verdict = 'sound') = 0
"""

UNPAIRED_POSTS = f"""{WITH_DOCUMENTS}
SELECT object_key, item_index, tag, question_id, answer_id,
       CASE WHEN question_id IS NULL THEN 'null_id' WHEN kind = 'questions' THEN 'unanswered' ELSE 'orphan' END
           AS reason,
       EXISTS (FROM posts other WHERE other.question_id = post.question_id AND other.kind <> post.kind)
           AS partner_elsewhere
FROM posts post ANTI JOIN documents USING (tag, question_id)
"""

OVERWRITTEN_ANSWERS = f"""{WITH_DOCUMENTS}
SELECT *, max(answer_id) OVER question AS kept_answer_id,
       row_number() OVER (question ORDER BY answer_id DESC) AS answer_rank, count(*) OVER question AS answer_count
FROM (SELECT DISTINCT tag, question_id, answer_id FROM pairs WHERE answer_id IS NOT NULL)
WINDOW question AS (PARTITION BY tag, question_id)
QUALIFY answer_rank > 1
"""

REPEATED_RAW_POSTS = f"""{WITH_POSTS}
SELECT tag, kind, if(kind = 'questions', question_id, answer_id) AS post_id, count(*) AS copies,
       count(DISTINCT object_key) AS page_count, count(DISTINCT (question_id, title, link, body)) AS versions
FROM posts WHERE post_id IS NOT NULL GROUP BY ALL HAVING copies > 1
"""

CROSS_TAG_OVERLAP = f"""{WITH_DOCUMENTS}, sized AS (
    SELECT tag, question_id, answer_id, count(*) OVER (PARTITION BY tag) AS size FROM documents
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_questions,
       count(*) FILTER (a.answer_id IS DISTINCT FROM b.answer_id) AS different_answers,
       a.size AS documents_a, b.size AS documents_b
FROM sized a JOIN sized b USING (question_id) WHERE a.tag < b.tag GROUP BY ALL
"""

RECONCILE_RAW_AND_CLEANED = rf"""{WITH_DOCUMENTS}
SELECT object_key, {TAG} AS tag,
       CASE WHEN content IS NULL THEN 'missing' WHEN question_id IS NULL THEN 'leftover' ELSE 'present' END AS status
FROM (SELECT {DOCUMENT_KEY} AS object_key, question_id FROM documents)
FULL JOIN (FROM stored_objects WHERE regexp_full_match(object_key, 'cleaned/alder/[^/]+/qa_pair_-?[0-9]+\.json'))
USING (object_key)
"""
