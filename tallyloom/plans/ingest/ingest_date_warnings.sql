SELECT file_name, line_no, field_name, row_id, date_text
FROM ${date_cells}
WHERE reason IS NULL AND raw_text <> '' AND day IS NULL
