WITH lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start,
           CASE WHEN coalesce(customer_id, '') = '' THEN 'unknown'
                WHEN month_start <= min(order_date) OVER (PARTITION BY customer_id) THEN 'new'
                ELSE 'returning'
           END AS customer_kind
    FROM order_lines
    WHERE order_date IS NOT NULL
)
SELECT month_start, customer_kind,
       count(DISTINCT nullif(customer_id, '')) AS customer_count,
       count(DISTINCT order_id) AS order_count,
       round(sum(coalesce(sales, 0)), 2) AS total_sales
FROM lines
GROUP BY ALL
