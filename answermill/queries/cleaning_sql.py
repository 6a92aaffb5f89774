"""DuckDB reference queries for the cleaning and export runs."""

from answermill.queries.shared_sql import (
    DOCUMENT_KEY,
    NEWEST_FIRST,
    SECOND_LOAD_START,
    DEFAULT_TAGS,
    WITH_DOCUMENTS,
    WITH_FETCHES,
    flat_document_sql,
)

KEYED_TEXT = flat_document_sql(
    question_id="question_id",
    title="title",
    question_body="question_body",
    answer_body="answer_body",
)

CLEAN_ONE_TAG = f"""{WITH_DOCUMENTS}
SELECT {DOCUMENT_KEY} AS object_key, question_id, {KEYED_TEXT} AS content FROM documents WHERE tag = 'python-polars'
"""

CLEAN_ALL_TAGS = f"""{WITH_DOCUMENTS}
SELECT {DOCUMENT_KEY} AS object_key, tag, question_id, title, question_body, answer_body
FROM documents WHERE tag IN {DEFAULT_TAGS}
"""

CLEAN_CONTRACT_DOCUMENTS = f"""{WITH_DOCUMENTS}
SELECT {DOCUMENT_KEY} AS object_key, question_id, question_body AS question, title, link, answer_id,
       answer_body AS answer
FROM documents
"""

CLEAN_TAGS_INDEPENDENTLY = f"""{WITH_DOCUMENTS}, health AS (
    SELECT tag, count(*) FILTER (kind = 'questions') AS question_pages,
           count(*) FILTER (kind = 'answers') AS answer_pages,
           count(*) FILTER (verdict <> 'sound') AS broken_pages,
           question_pages > 0 AND answer_pages > 0 AND broken_pages = 0 AS good
    FROM (SELECT unnest({DEFAULT_TAGS}) AS tag) LEFT JOIN pages USING (tag)
    GROUP BY tag
)
SELECT tag, if(good, 'done', 'failed') AS status, if(good, 1, 2) AS attempts,
       question_pages, answer_pages, broken_pages,
       (SELECT count(*) FROM documents WHERE good AND documents.tag = health.tag) AS documents
FROM health
"""

CLEAN_INTO_EXISTING_STORE = f"""{WITH_DOCUMENTS}, written AS (
    SELECT {DOCUMENT_KEY} AS object_key, {KEYED_TEXT} AS content FROM documents WHERE tag IN {DEFAULT_TAGS}
)
SELECT object_key,
       CASE WHEN written.content IS NULL THEN 'kept' WHEN earlier.content IS NULL THEN 'created' ELSE 'replaced' END
           AS effect,
       coalesce(written.content, earlier.content) AS content
FROM written FULL JOIN stored_objects earlier USING (object_key)
"""

CLEAN_CHANGED_QUESTIONS = f"""{WITH_DOCUMENTS}, earlier AS (
    SELECT * FROM pairs WHERE landed_at < {SECOND_LOAD_START} QUALIFY row_number() OVER ({NEWEST_FIRST}) = 1
)
SELECT tag, question_id, if(e.landed_at IS NULL, 'new', 'changed') AS effect, d.title, d.question_body, d.answer_body
FROM documents d LEFT JOIN earlier e USING (tag, question_id)
WHERE e.landed_at IS NULL OR d.title IS DISTINCT FROM e.title OR d.question_body IS DISTINCT FROM e.question_body
   OR d.answer_body IS DISTINCT FROM e.answer_body
"""

CLEAN_WITH_BEST_ANSWER = f"""{WITH_FETCHES}, best AS (
    SELECT * FROM answers
    QUALIFY row_number() OVER (PARTITION BY question_id
                               ORDER BY is_accepted IS TRUE DESC, score DESC NULLS LAST, answer_id DESC) = 1
)
SELECT unnest(list_intersect(tags, {DEFAULT_TAGS})) AS tag, question_id, answer_id, title,
       questions.body AS question_body, best.body AS answer_body
FROM questions JOIN best USING (question_id)
"""

PAIR_INDEX = """
    row_number() OVER (PARTITION BY tag ORDER BY question_id, answer_id NULLS FIRST, title NULLS FIRST,
                                                 question_body NULLS FIRST, answer_body NULLS FIRST) - 1"""

EXPORT_NUMBERED_PAIRS = f"""{WITH_DOCUMENTS}
SELECT tag, {PAIR_INDEX} AS pair_index, 'output/' || tag || '_dataset/pair_' || pair_index || '.json' AS object_key,
       title, question_body, answer_body
FROM pairs
"""

OVERWRITE_TAG_PARTITIONS = f"""{WITH_DOCUMENTS}
SELECT tag, question_id, answer_id, title, question_body, answer_body, if(tag IN {DEFAULT_TAGS}, 2, 1) AS run_no
FROM pairs WHERE tag IN {DEFAULT_TAGS} OR landed_at < {SECOND_LOAD_START}
"""
