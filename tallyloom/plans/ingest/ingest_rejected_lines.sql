SELECT file_name, line_no, CASE WHEN parse_reason IS NULL THEN 'clean' ELSE 'parse' END AS stage, reason, line_text
FROM ${checked_lines}
WHERE reason IS NOT NULL
