"""DuckDB reference SQL for the rewrite reports."""

from answermill.queries.shared_sql import CALLS_CTE, USER_NAME, WITH_STORED

PARSE_MODEL_REPLIES = f"""WITH {CALLS_CTE}
SELECT call_id, object_key, contains(reply, '```') IS TRUE AS had_fence, verdict, payload
FROM calls WHERE error_kind IS NULL
"""

MODEL_CALL_USAGE = f"""WITH {CALLS_CTE}
SELECT make_timestamp(epoch_us(called_at))::DATE AS call_date, {USER_NAME} AS user_name,
       count(*) AS calls, count(DISTINCT object_key) AS documents,
       count(*) FILTER (error_kind IN ('rate_limit', 'api_error')) AS transient_errors,
       count(*) FILTER (error_kind NOT IN ('rate_limit', 'api_error')) AS other_errors,
       sum(spent)::BIGINT AS tokens,
       sum(if(error_kind IS NULL AND verdict = 'usable', 0, spent))::BIGINT AS wasted_tokens,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT *, coalesce(prompt_tokens, 0)::BIGINT + coalesce(reply_tokens, 0) AS spent FROM calls)
GROUP BY ALL
"""

REWRITE_PROGRESS_COUNTS = f"""{WITH_STORED}
SELECT user_name, tag, count(*) AS object_count, count(*) FILTER (is_source) AS source_count,
       count(*) FILTER (is_output) AS output_count, count(*) FILTER (is_source AND NOT is_pending) AS done_count,
       count(*) FILTER (is_pending) AS pending_count, done_count / nullif(source_count, 0) AS done_share
FROM (SELECT *, object_key IN (SELECT object_key FROM pending) AS is_pending FROM stored)
GROUP BY user_name, tag
"""

REWRITE_OUTCOME_COUNTS = f"""{WITH_STORED}, {CALLS_CTE}, attempts AS (
    SELECT object_key, user_name, attempt,
           CASE WHEN attempt = 0 THEN 'unreadable'
                WHEN error_kind IN ('rate_limit', 'api_error') THEN if(attempt = 6, 'retries_exhausted', NULL)
                WHEN error_kind IS NOT NULL OR call_id IS NULL THEN 'call_error'
                WHEN verdict = 'invalid' THEN 'invalid_reply'
                WHEN verdict = 'empty' THEN 'skipped'
                ELSE 'written' END AS outcome
    FROM (SELECT object_key, user_name, unnest(if(value IS NULL, [0], [1, 2, 3, 4, 5, 6])) AS attempt FROM pending)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY call_id) AS attempt FROM calls)
    USING (object_key, attempt)
)
SELECT user_name, outcome, count(*) AS documents, sum(attempt)::BIGINT AS calls
FROM (FROM attempts WHERE outcome IS NOT NULL QUALIFY attempt = min(attempt) OVER (PARTITION BY object_key))
GROUP BY ALL
"""
