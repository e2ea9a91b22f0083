WITH versions AS (SELECT DISTINCT * FROM sales_data),
failures AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (order_date IS NULL) AS no_order_date,
           count(*) FILTER (ship_date IS NULL) AS no_ship_date,
           count(*) FILTER (ship_date < order_date) AS ship_before_order,
           count(*) FILTER (regexp_full_match(order_id, '[\pZ\t-\r\x{1c}-\x{1f}\x{85}]*')) AS blank_order_id,
           count(*) FILTER (sales = 0) AS zero_sales,
           count(*) FILTER (sales < 0) AS negative_sales,
           count(*) FILTER (quantity <= 0) AS quantity_not_positive,
           count(*) - (SELECT count(*) FROM versions) AS exact_copy,
           count(*) FILTER (row_id IN (SELECT row_id FROM versions GROUP BY row_id HAVING count(*) > 1))
               AS conflicting_row_id
    FROM sales_data
)
SELECT check_name, failed_rows, total_rows, failed_rows / nullif(total_rows, 0) AS failed_share
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)
