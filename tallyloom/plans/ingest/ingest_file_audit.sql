SELECT file_name,
       min(csv_lines.uploaded_at) AS uploaded_at,
       count(*) AS total_lines,
       count(*) FILTER (line_no = 1) AS skipped_lines,
       count(parse_reason) AS parse_rejects,
       count(reason) - count(parse_reason) AS clean_rejects,
       count(*) FILTER (loaded) AS loaded_rows,
       count(*) FILTER (loaded AND order_date IS NULL) AS undated_rows,
       min(order_date) FILTER (loaded) AS first_order_date,
       max(order_date) FILTER (loaded) AS last_order_date,
       round(coalesce(sum(sales) FILTER (loaded), 0), 2) AS total_sales
FROM csv_lines
LEFT JOIN (SELECT *, reason IS NULL AS loaded FROM ${checked_lines}) USING (file_name, line_no)
GROUP BY file_name
