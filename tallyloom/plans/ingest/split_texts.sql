-- Splits the column `text` of a relation `texts`, which the including statement defines.
SELECT * EXCLUDE (first_field),
       CASE WHEN text IS NULL THEN 'missing'
            WHEN regexp_full_match(text, '[\pZ\t-\r\x{1c}-\x{1f}\x{85}]*') THEN 'blank'
            WHEN list_max([length(field) FOR field IN fields]) > 131072 THEN 'field_too_long'
            WHEN len(fields) < 21 THEN 'short'
            WHEN first_field IN ('row id', 'row_id') THEN 'header'
            WHEN first_field = '' THEN 'no_row_id'
       END AS parse_reason
FROM (
    SELECT *,
           [CASE WHEN field LIKE '"%'
                 THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                 ELSE field END
            FOR field IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields,
           lower(regexp_replace(fields[1], '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS first_field
    FROM texts
)
