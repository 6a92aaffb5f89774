"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM referred
"""

WITHOUT_BOILERPLATE = r"""
WITH split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines),
carried AS (SELECT DISTINCT bare, source FROM trimmed WHERE bare <> ''),
common AS (SELECT bare FROM carried GROUP BY bare HAVING count(*) >= 3)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (common.bare IS NULL), '') AS text,
    count(common.bare) AS n_removed_lines
FROM trimmed LEFT JOIN common ON trimmed.bare = common.bare
GROUP BY doc_id
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size, regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM texts
"""
