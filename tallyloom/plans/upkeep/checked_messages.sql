-- Every distinct queue message, parsed and cleaned, with the reason why it is rejected.
WITH texts AS (SELECT DISTINCT *, payload AS text FROM sale_messages),
     records AS MATERIALIZED ${split_texts},
     checked AS MATERIALIZED ${typed_records}
SELECT * FROM checked
