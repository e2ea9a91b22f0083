"""Reference DuckDB queries over ``documents``, used by the tests to verify the output of some corpus jobs."""

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY digest ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       digest AS text_sha256
FROM hashed
WINDOW same_text AS (PARTITION BY digest)
"""

REPEATED_LINES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20
              AND count(DISTINCT [doc_id]) OVER same_key >= 3
              AND doc_id IS DISTINCT FROM max(doc_id) OVER same_key AS dropped
    FROM keyed
    WINDOW same_key AS (PARTITION BY key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""
