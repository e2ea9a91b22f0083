SELECT stage, reason, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM ${ingest_rejected_lines}
GROUP BY ALL
