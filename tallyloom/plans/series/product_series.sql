-- Every product's monthly quantity, from its first month to the table's last.
WITH lines AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM order_lines),
calendar AS (
    SELECT product_id,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM lines), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, month_start, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM calendar LEFT JOIN lines USING (product_id, month_start)
GROUP BY product_id, month_start
