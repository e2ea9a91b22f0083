WITH lines AS MATERIALIZED (
    WITH texts AS (SELECT file_name, line_no, line_text AS text FROM csv_lines WHERE line_no <> 1)
    SELECT file_name, line_no, text, len(fields) AS field_count,
           regexp_full_match(text, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*"([^"]|"")*') AS opens,
           length(regexp_replace(text, '[^"]', '', 'g')) % 2 = 1 AS odd
    FROM ${split_texts}
), spans AS (
    SELECT file_name, line_no AS first_line, opens,
           min(line_no) FILTER (odd) OVER (
               PARTITION BY file_name ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS last_line
    FROM lines
), texts AS (
    SELECT spans.file_name, first_line AS line_no, count(*) AS line_count,
           string_agg(text, chr(10) ORDER BY lines.line_no) AS text
    FROM spans
    JOIN lines ON lines.file_name = spans.file_name AND lines.line_no BETWEEN first_line AND last_line
    WHERE spans.opens
    GROUP BY spans.file_name, first_line, last_line
    HAVING count(*) = last_line - first_line + 1 AND max(field_count) < 21
), records AS MATERIALIZED ${split_texts}
SELECT file_name, line_no, line_count, fields[17] AS product_name,
       row_id, order_id, order_date, ship_date, sales, quantity, profit, profit_margin
FROM ${typed_records}
WHERE reason IS NULL AND len(fields) = 21
