WITH judged AS (
    SELECT *,
           count(*) FILTER (layout LIKE 'd%' AND day(day) > 12) OVER (PARTITION BY file_name)
               > count(*) FILTER (layout LIKE 'm%' AND day(day) > 12) OVER (PARTITION BY file_name) AS day_first
    FROM ${date_cell_layouts}
    WHERE reason IS NULL
), reread AS (
    SELECT *,
           coalesce(CASE WHEN NOT day_first THEN NULL
                         WHEN layout = 'm-d-y' THEN try_strptime(date_text, '%d-%m-%y')
                         WHEN layout LIKE 'm%' THEN try_strptime(date_text, ['%d-%m-%Y', '%d/%m/%Y'])
                    END::DATE, day) AS repaired
    FROM judged
)
SELECT file_name, line_no, row_id, day_first,
       max(repaired) FILTER (field_name = 'order_date') AS order_date,
       max(repaired) FILTER (field_name = 'ship_date') AS ship_date,
       bool_or(repaired IS DISTINCT FROM day) AS changed
FROM reread
GROUP BY ALL
