-- Both date fields of every line that is a record, one per row.
SELECT file_name, line_no, row_id, reason,
       unnest(['order_date', 'ship_date']) AS field_name,
       unnest(fields[3:4]) AS raw_text,
       unnest(date_texts) AS date_text,
       unnest(dates) AS day
FROM ${checked_lines}
WHERE parse_reason IS NULL
