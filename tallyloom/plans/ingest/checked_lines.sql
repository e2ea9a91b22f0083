-- Every uploaded line after a file's first, parsed and cleaned, with the reason why it is dropped.
WITH texts AS (SELECT *, line_text AS text FROM csv_lines WHERE line_no <> 1),
     records AS MATERIALIZED ${split_texts},
     checked AS MATERIALIZED ${typed_records}
SELECT * FROM checked
