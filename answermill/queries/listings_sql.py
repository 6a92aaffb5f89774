"""DuckDB reference SQL for the listing reports."""

from answermill.queries.shared_sql import (
    IS_JSON,
    IS_OUTPUT,
    IS_SOURCE,
    SIBLING_KEY,
    USER_NAME,
)

# sightings: each listed key with its page. inventory: the latest entry for each key.
WITH_LISTING_ENTRIES = """
WITH RECURSIVE sightings AS (
    SELECT page_id, listing_id, listed_at, entry.*
    FROM (SELECT *, unnest(entries) AS entry FROM listing_pages) WHERE entry.object_key IS NOT NULL
), inventory AS (
    SELECT object_key, size_bytes, modified_at, listed_at AS last_listed_at,
           count(DISTINCT page_id) OVER (PARTITION BY object_key) AS page_count
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY object_key
                               ORDER BY listed_at DESC, modified_at DESC NULLS LAST, size_bytes DESC NULLS LAST) = 1
)"""

DISTINCT_KEYS = f"{WITH_LISTING_ENTRIES} SELECT object_key FROM inventory"

MERGE_LISTING_PAGES = f"{WITH_LISTING_ENTRIES} SELECT * FROM inventory"

PENDING_REWRITE_KEYS = f"""{WITH_LISTING_ENTRIES}
SELECT object_key, {SIBLING_KEY} AS output_key
FROM inventory WHERE {IS_SOURCE} AND output_key NOT IN (SELECT object_key FROM inventory)
"""

AUDIT_PREFIX_LAYOUT = f"""{WITH_LISTING_ENTRIES}
SELECT prefix, count(object_key) AS object_count, count(*) FILTER ({IS_JSON}) AS json_count,
       CASE WHEN object_count = 0 THEN 'missing' WHEN json_count = 0 THEN 'no_json'
            WHEN json_count = 1 THEN 'single_file' ELSE 'ok' END AS status
FROM (SELECT DISTINCT prefix FROM destinations WHERE prefix <> '')
LEFT JOIN inventory ON starts_with(object_key, prefix)
GROUP BY prefix
"""

RECONCILE_LISTING_WITH_STORE = f"""{WITH_LISTING_ENTRIES}
SELECT object_key,
       CASE WHEN page_count IS NULL THEN 'unlisted' WHEN content IS NULL THEN 'gone' ELSE 'changed' END AS finding,
       size_bytes AS listed_bytes, strlen(content) AS stored_bytes
FROM inventory FULL JOIN stored_objects USING (object_key)
WHERE finding <> 'changed' OR listed_bytes <> stored_bytes OR inventory.modified_at <> stored_objects.modified_at
"""

FOLLOW_LISTING_PAGES = f"""{WITH_LISTING_ENTRIES}, reached AS (
    SELECT listing_id, page_id, next_token FROM listing_pages WHERE page_token IS NULL
    UNION
    SELECT page.listing_id, page.page_id, page.next_token
    FROM reached
    JOIN listing_pages page ON page.listing_id = reached.listing_id AND page.page_token = reached.next_token
)
SELECT page.listing_id, count(DISTINCT page.page_id) AS page_count, count(DISTINCT reached.page_id) AS reached_pages,
       count(DISTINCT object_key) AS reached_keys,
       bool_or(reached.page_id IS NOT NULL AND reached.next_token IS NULL) AS is_complete
FROM listing_pages page
LEFT JOIN reached ON reached.page_id = page.page_id
LEFT JOIN sightings ON sightings.page_id = reached.page_id
GROUP BY page.listing_id
"""

# Exact values of the counts that `approx_listing_counts` estimates.
EXACT_LISTING_COUNTS = f"""{WITH_LISTING_ENTRIES}
SELECT {USER_NAME} AS user_name, count(*) AS object_count, count(*) FILTER ({IS_SOURCE}) AS source_count,
       count(*) FILTER ({IS_OUTPUT}) AS output_count
FROM inventory GROUP BY ALL
"""
