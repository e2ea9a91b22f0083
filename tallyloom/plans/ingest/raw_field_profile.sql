WITH cells AS (
    SELECT field_name, value,
           regexp_replace(value, '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS trimmed,
           count(value) OVER (PARTITION BY field_name, value) AS uses
    FROM raw_records UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
), profiled AS (
    SELECT field_name,
           count(*) AS total_rows,
           count(*) - count(value) AS null_count,
           count(*) FILTER (trimmed = '') AS blank_count,
           count(*) FILTER (trimmed NOT IN ('', value)) AS padded_count,
           count(DISTINCT value) AS distinct_count,
           max(length(value)) AS max_length,
           first(value ORDER BY uses DESC, value) AS top_value,
           nullif(max(uses), 0) AS top_count
    FROM cells
    GROUP BY field_name
)
SELECT column_name AS field_name,
       coalesce(COLUMNS(['total_rows', 'null_count', 'blank_count', 'padded_count', 'distinct_count']), 0),
       max_length, top_value, top_count
FROM (DESCRIBE raw_records)
LEFT JOIN profiled ON field_name = column_name
