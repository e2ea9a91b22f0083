-- The date fields with the layout by which each is read.
SELECT *,
       CASE WHEN date_text = '' THEN 'blank'
            WHEN day IS NULL THEN 'unreadable'
            ELSE replace(CASE WHEN length(parts[1]) = 4 THEN 'Y-m-d'
                              ELSE if(try_cast(parts[1] AS INTEGER) = month(day), 'm-d-', 'd-m-')
                                   || if(length(parts[3]) = 4, 'Y', 'y') END,
                         '-', regexp_extract(date_text, '[-/]'))
       END AS layout
FROM (SELECT *, regexp_split_to_array(date_text, '[-/]') AS parts FROM ${date_cells})
