"""Independent DuckDB SQL implementations of exact deduplication and repeated-line removal."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), frequent AS (
    SELECT key, max(doc_id) AS owner
    FROM keyed
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(owner != doc_id, false) AS goes FROM keyed LEFT JOIN frequent USING (key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
