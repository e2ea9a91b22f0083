WITH records AS (SELECT list_value(*COLUMNS(*)) AS fields, NULL::VARCHAR AS parse_reason FROM raw_records),
labelled AS (
    SELECT *,
           [nullif(regexp_replace(cell, '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '')
            FOR cell IN fields[5:17]] AS labels
    FROM ${typed_records}
    WHERE reason IS NULL
)
SELECT row_id, order_id, order_date, ship_date,
       labels[1] AS ship_mode, labels[2] AS customer_id, labels[3] AS customer_name, labels[4] AS segment,
       labels[5] AS country, labels[6] AS city, labels[7] AS state, labels[8] AS postal_code,
       labels[9] AS region, labels[10] AS product_id, labels[11] AS category, labels[12] AS sub_category,
       labels[13] AS product_name,
       sales, quantity, discount, profit, profit_margin
FROM labelled
