WITH reported AS (
    SELECT 1 AS precedence, 'csv_lines' AS source_name, * FROM ${loaded_sales}
    UNION
    SELECT 2, 'order_lines', row_id, coalesce(order_id, ''), order_date, ship_date,
           coalesce(sales, 0), coalesce(quantity, 0), coalesce(profit, 0), coalesce(profit / nullif(sales, 0), 0)
    FROM order_lines
    UNION
    SELECT 3, 'sale_messages', row_id, order_id, order_date, ship_date, sales, quantity, profit, profit_margin
    FROM ${checked_messages}
    WHERE reason IS NULL
)
SELECT * EXCLUDE (precedence)
FROM reported
QUALIFY precedence = min(precedence) OVER (PARTITION BY row_id)
