SELECT file_name, field_name, layout,
       count(*) AS value_count,
       count(*) FILTER (layout LIKE 'm%' AND day(day) <= 12 AND day(day) <> month(day)) AS ambiguous_count
FROM ${date_cell_layouts}
GROUP BY ALL
