"""SQL fragments shared by the DuckDB reference queries.

Each `*_sql` module defines the expected results of the corresponding Spark queries, for comparison in tests. The
statements read the snapshot's tables as views. They assume that no JSON object has duplicate keys.
"""

DEFAULT_TAGS = (
    "['apache-spark', 'python-polars', 'sql', 'pyspark', 'dbt', 'docker', 'airflow']"
)
REQUIRED_KEYS = "['question_id', 'question', 'title', 'link', 'answer_id', 'answer']"
SECOND_LOAD_START = "TIMESTAMPTZ '2024-06-01 00:00:00+00'"

IS_JSON = "ends_with(object_key, '.json')"
IS_OUTPUT = "contains(object_key, '_better_response.json')"
IS_SOURCE = f"({IS_JSON} AND NOT {IS_OUTPUT})"
SIBLING_KEY = "replace(object_key, '.json', '_better_response.json')"
USER_NAME = "string_split(object_key, '/')[:-2][2]"
TAG = "string_split(object_key, '/')[:-2][3]"
DOCUMENT_KEY = "'cleaned/alder/' || tag || '/qa_pair_' || question_id || '.json'"


def strict_json_sql(text: str) -> str:
    """Build SQL that parses strict JSON or yields null. DuckDB alone also accepts trailing commas, NaN and Infinity."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    has_nonstandard_syntax = rf"regexp_matches({masked_text}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END)::JSON"


def trim_sql(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def flat_document_sql(**fields: str) -> str:
    """Build SQL that serializes ID and string fields as a JSON object in the stored format (4-space indent)."""
    lines = (
        f"""'    "{name}": ' || coalesce({f"{column}::VARCHAR" if name.endswith("_id") else _json_quote_sql(column)}, 'null')"""
        for name, column in fields.items()
    )
    return (
        "'{' || chr(10) || "
        + " || ',' || chr(10) || ".join(lines)
        + " || chr(10) || '}'"
    )


def _json_quote_sql(text: str) -> str:
    segments = f"regexp_extract_all({text}, '(?s)[ -~]+|.')"
    escaped = r"""
        CASE WHEN unicode(piece) BETWEEN 32 AND 126 OR unicode(piece) IN (8, 9, 10, 12, 13)
                 THEN to_json(piece)::VARCHAR
             WHEN unicode(piece) < 65536 THEN printf('"\u%04x"', unicode(piece))
             ELSE printf('"\u%04x\u%04x"', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024) END"""
    return f"""'"' || array_to_string(list_transform({segments}, lambda piece: ({escaped})[2:-2]), '') || '"'"""


# pages: each raw file with its validation status. elements: the exploded items arrays. posts: items of valid pages.
WITH_POSTS = rf"""
WITH files AS MATERIALIZED (
    SELECT object_key, modified_at, nullif(place.tag, '') AS tag, nullif(place.kind, '') AS kind,
           ('0' || place.digits)::BIGINT AS page_no, {strict_json_sql("content")} AS page
    FROM (SELECT *, regexp_extract(object_key, '^input/([^/]+)/(questions|answers)(?:-([0-9]{{1,18}}))?\.json$',
                                   ['tag', 'kind', 'digits']) AS place FROM raw_files)
), elements AS MATERIALIZED (
    SELECT object_key, modified_at, tag, kind, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
    FROM (SELECT * EXCLUDE (page), json_extract(page, '$.items[*]') AS items FROM files WHERE tag IS NOT NULL)
), tallies AS (
    SELECT object_key, count(*) FILTER (is_null) AS null_count, count(*) FILTER (NOT is_null) AS item_count,
           bool_and(is_null OR fits) AS all_fit
    FROM (SELECT object_key, coalesce(json_type(item), 'NULL') = 'NULL' AS is_null,
                 json_type(item) = 'OBJECT'
                 AND list_bool_and([coalesce(json_type(item, name), 'NULL') IN ('NULL', 'VARCHAR')
                                    FOR name IN if(kind = 'questions', ['title', 'body', 'link'], ['body'])])
                 AND list_bool_and([coalesce(json_type(item, name), 'NULL') = 'NULL'
                                    OR (json_type(item, name) IN ('BIGINT', 'UBIGINT')
                                        AND TRY_CAST(item ->> name AS BIGINT) IS NOT NULL)
                                    FOR name IN if(kind = 'questions', ['question_id'], ['question_id', 'answer_id'])])
                 AS fits
          FROM elements)
    GROUP BY object_key
), pages AS MATERIALIZED (
    SELECT object_key, tag, kind, page_no,
           CASE WHEN tag IS NULL THEN 'ignored'
                WHEN page IS NULL THEN 'invalid_json'
                WHEN json_type(page, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
                WHEN NOT all_fit THEN 'bad_item'
                ELSE 'sound' END AS verdict,
           if(verdict = 'sound', coalesce(tallies.item_count, 0), NULL) AS item_count,
           if(verdict = 'sound', coalesce(tallies.null_count, 0), NULL) AS null_count,
           verdict = 'sound' AND (page -> '$.has_more')::VARCHAR IS NOT DISTINCT FROM 'true' AS has_more
    FROM files LEFT JOIN tallies USING (object_key)
), posts AS MATERIALIZED (
    SELECT object_key, modified_at, item_index, tag, kind,
           TRY_CAST(item ->> 'question_id' AS BIGINT) AS question_id,
           if(kind = 'answers', TRY_CAST(item ->> 'answer_id' AS BIGINT), NULL) AS answer_id,
           if(kind = 'questions', item ->> 'title', NULL) AS title,
           if(kind = 'questions', item ->> 'link', NULL) AS link,
           item ->> 'body' AS body
    FROM elements
    WHERE json_type(item) = 'OBJECT' AND object_key IN (SELECT object_key FROM pages WHERE verdict = 'sound')
)"""

NEWEST_FIRST = """
    PARTITION BY tag, question_id
    ORDER BY answer_id DESC NULLS LAST, title DESC NULLS LAST, question_body DESC NULLS LAST,
             answer_body DESC NULLS LAST, link DESC NULLS LAST"""

# pairs: questions joined to answers, with the later ingestion time. documents: the latest pair per tag and question.
WITH_DOCUMENTS = f"""{WITH_POSTS}, pairs AS (
    SELECT tag, question_id, q.title, q.link, q.body AS question_body, a.answer_id, a.body AS answer_body,
           greatest(q.modified_at, a.modified_at) AS landed_at
    FROM posts q JOIN posts a USING (tag, question_id)
    WHERE q.kind = 'questions' AND a.kind = 'answers'
), documents AS (
    SELECT * FROM pairs QUALIFY row_number() OVER ({NEWEST_FIRST}) = 1
)"""

# stored: each file with its parsed JSON value, null if invalid. pending: the sources without a rewrite output.
WITH_STORED = f"""
WITH stored AS MATERIALIZED (
    SELECT *, {USER_NAME} AS user_name, {TAG} AS tag, {IS_JSON} AS is_json, {IS_SOURCE} AS is_source,
           {IS_OUTPUT} AS is_output, {SIBLING_KEY} AS output_key, {strict_json_sql("content")} AS value,
           coalesce(json_type(value) = 'OBJECT', false) AS is_object,
           is_object AND list_has_all(json_keys(value), {REQUIRED_KEYS}) AS is_complete
    FROM stored_objects
), pending AS (
    SELECT * FROM stored WHERE is_source AND output_key NOT IN (SELECT object_key FROM stored)
), prefixes AS (
    SELECT DISTINCT prefix FROM destinations WHERE prefix <> ''
)"""

# calls: deduplicated model calls, each with its payload and validation status.
CALLS_CTE = f"""calls AS MATERIALIZED (
    SELECT * EXCLUDE (value),
           CASE WHEN value IS NULL THEN 'invalid'
                WHEN json(value)::VARCHAR IN ('{{}}', '[]', '""', 'false', 'null') THEN 'empty'
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(payload AS DOUBLE) = 0
                    THEN 'empty'
                ELSE 'usable' END AS verdict
    FROM (SELECT DISTINCT *, {trim_sql("replace(replace(reply, '```json', ''), '```', '')")} AS payload,
                 {strict_json_sql("payload")} AS value
          FROM model_calls)
)"""

# questions, answers: the latest fetch of each post. landed: one row per fetch and default tag it is ingested under.
WITH_FETCHES = f"""
WITH questions AS (
    SELECT * FROM question_posts QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) = 1
), answers AS (
    SELECT * FROM answer_posts QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY fetched_at DESC) = 1
), filed AS (
    SELECT *, unnest(list_intersect(tags, {DEFAULT_TAGS})) AS tag FROM question_posts
), landed AS (
    SELECT 'questions' AS kind, * FROM filed
    UNION ALL BY NAME
    SELECT 'answers' AS kind, * FROM answer_posts JOIN (SELECT DISTINCT tag, question_id FROM filed) USING (question_id)
)"""
