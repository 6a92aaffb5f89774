"""DuckDB queries for the expected state of each streaming job after all input has been processed."""

from answermill.queries.listings_sql import WITH_LISTING_ENTRIES
from answermill.queries.shared_sql import (
    IS_SOURCE,
    SIBLING_KEY,
    WITH_DOCUMENTS,
    WITH_FETCHES,
    WITH_STORED,
)

STREAM_INGEST_POSTS = f"""{WITH_FETCHES}
SELECT DISTINCT tag, kind, if(kind = 'questions', question_id, answer_id) AS post_id, fetched_at, question_id, body
FROM landed
"""

STREAM_PAIR_POSTS = f"""{WITH_FETCHES}
SELECT answer_id, question_id, title, questions.body AS question_body, answers.body AS answer_body
FROM answers JOIN questions USING (question_id)
"""

STREAM_CLEAN_DOCUMENTS = f"""{WITH_DOCUMENTS}
SELECT tag, question_id, title, question_body, answer_body FROM documents
"""

STREAM_AUDIT_DOCUMENTS = f"""{WITH_STORED}
SELECT user_name, tag, count(*) AS documents, count(*) FILTER (NOT is_object) AS unreadable,
       count(*) FILTER (is_object AND NOT is_complete) AS incomplete, count(*) FILTER (is_complete) AS complete
FROM stored WHERE is_json GROUP BY ALL
"""

STREAM_REWRITE_BACKLOG = f"""{WITH_LISTING_ENTRIES}, seen AS (
    SELECT object_key, min(listed_at) AS seen_at, {IS_SOURCE} AS is_source, {SIBLING_KEY} AS output_key
    FROM sightings GROUP BY object_key
)
SELECT source.object_key, if(rewrite.seen_at IS NULL, 'pending', 'done') AS status,
       source.seen_at AS first_seen_at, rewrite.seen_at AS done_seen_at
FROM seen source LEFT JOIN seen rewrite ON rewrite.object_key = source.output_key
WHERE source.is_source
"""

STREAM_MODEL_ERROR_RATES = """
SELECT time_bucket(INTERVAL 1 HOUR, called_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (error_kind = 'rate_limit') AS rate_limited,
       count(*) FILTER (error_kind = 'api_error') AS api_errors,
       count(*) FILTER (error_kind NOT IN ('rate_limit', 'api_error')) AS other_errors,
       count(error_kind) / count(*) AS error_share
FROM (SELECT DISTINCT call_id, called_at, error_kind FROM model_calls) GROUP BY ALL
"""
