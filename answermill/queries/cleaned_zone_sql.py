"""DuckDB reference queries for the checks, audits and tables built on the stored documents."""

from answermill.queries.shared_sql import REQUIRED_KEYS, WITH_POSTS, WITH_STORED

CHECK_CLEANED_OUTPUT = f"""{WITH_STORED}
SELECT prefix, count(object_key) AS object_count, count(*) FILTER (is_json) AS json_count,
       min(object_key) FILTER (is_json) AS first_key, object_count > 0 AND json_count <> 1 AS path_ok,
       coalesce(arg_min(is_complete, object_key) FILTER (is_json), true) AS format_ok, path_ok AND format_ok AS passed
FROM prefixes LEFT JOIN stored ON starts_with(object_key, prefix)
GROUP BY prefix
"""

AUDIT_REQUIRED_KEYS = f"""{WITH_STORED}
SELECT prefix, required_key, count(object_key) AS documents, count(*) FILTER (NOT is_object) AS unreadable,
       count(*) FILTER (is_object AND required_key NOT IN json_keys(value)) AS missing,
       min(object_key) FILTER (is_object AND required_key NOT IN json_keys(value)) AS first_missing
FROM (SELECT prefix, unnest({REQUIRED_KEYS}) AS required_key FROM prefixes)
LEFT JOIN stored ON is_json AND starts_with(object_key, prefix)
GROUP BY prefix, required_key
"""

AUDIT_RERUN_COPIES = f"""{WITH_STORED}
SELECT object_key, first(object_key) OVER (copies ORDER BY modified_at, object_key) AS original_key,
       count(*) OVER copies AS group_size
FROM stored WHERE is_source AND starts_with(string_split(object_key, '/')[-1], 'pair_')
WINDOW copies AS (PARTITION BY string_split(object_key, '/')[:-2], content)
QUALIFY object_key <> original_key
"""

AUDIT_STORED_REWRITES = f"""{WITH_STORED}
SELECT rewrite.object_key, source.object_key AS source_key,
       CASE WHEN source_key IS NULL THEN 'orphan'
            WHEN rewrite.value IS NULL THEN 'damaged'
            WHEN source.modified_at > rewrite.modified_at THEN 'stale'
            ELSE 'current' END AS status
FROM stored rewrite LEFT JOIN stored source ON source.is_source AND source.output_key = rewrite.object_key
WHERE rewrite.is_output
"""


def _extract_string_sql(name: str) -> str:
    return f"if(json_type(value, '{name}') = 'VARCHAR', value ->> '{name}', NULL)"


def _extract_integer_sql(name: str) -> str:
    return f"if(json_type(value, '{name}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(value ->> '{name}' AS BIGINT), NULL)"


COMPACT_STORED_DOCUMENTS = f"""{WITH_STORED}
SELECT object_key, user_name, tag, {_extract_integer_sql("question_id")} AS question_id, {_extract_integer_sql("answer_id")} AS answer_id,
       {_extract_string_sql("title")} AS title, {_extract_string_sql("link")} AS link,
       coalesce({_extract_string_sql("question_body")}, {_extract_string_sql("question")}) AS question_body,
       coalesce({_extract_string_sql("answer_body")}, {_extract_string_sql("answer")}) AS answer_body
FROM stored WHERE is_source AND is_object
"""

PUBLISH_CURRENT_CORPUS = f"""{WITH_STORED}
SELECT source.object_key, rewrite.object_key IS NOT NULL AS is_rewritten,
       coalesce(rewrite.object_key, source.object_key) AS served_key,
       coalesce(rewrite.content, source.content) AS content
FROM stored source
LEFT JOIN (FROM stored WHERE is_object AND len(json_keys(value)) > 0) rewrite
       ON rewrite.object_key = source.output_key AND rewrite.modified_at >= source.modified_at
WHERE source.is_source AND source.is_object
"""

# Exact values of the proportions that `sampled_key_audit` estimates.
EXACT_BAD_SHARES = f"""{WITH_STORED}
SELECT prefix, count(object_key) AS documents, avg((NOT is_complete)::INTEGER) AS bad_share
FROM prefixes LEFT JOIN stored ON is_json AND starts_with(object_key, prefix)
GROUP BY prefix
"""

BACKFILL_REQUIRED_KEYS = f"""{WITH_POSTS}
SELECT object_key, question_id, question_body AS question, title,
       coalesce(link, (SELECT max(link) FROM posts WHERE posts.question_id = old.question_id)) AS link,
       coalesce(answer_id, (SELECT max(answer_id) FROM posts
                            WHERE posts.question_id = old.question_id AND body = old.answer_body)) AS answer_id,
       answer_body AS answer
FROM ({COMPACT_STORED_DOCUMENTS}) old
"""
