WITH files AS (
    SELECT file_name, count(*) AS line_count, min(uploaded_at) AS uploaded_at,
           string_agg(line_text, chr(10) ORDER BY line_no) AS contents
    FROM csv_lines
    GROUP BY file_name
)
SELECT file_name, line_count,
       first_value(file_name) OVER (PARTITION BY contents ORDER BY uploaded_at, file_name) AS original_file,
       original_file <> file_name AS is_repeat
FROM files
