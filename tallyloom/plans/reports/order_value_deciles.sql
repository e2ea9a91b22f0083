WITH orders AS (
    SELECT order_id, round(sum(sales), 2) AS value, sum(profit) AS profit FROM sales_data GROUP BY order_id
), ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY value DESC, order_id) - 1) // count(*) OVER () + 1 AS tenth FROM orders
), deciles AS (
    SELECT tenth::INTEGER AS decile, count(*) AS order_count, min(value) AS min_value, max(value) AS max_value,
           round(sum(value), 2) AS total_sales, round(sum(profit), 2) AS total_profit
    FROM ranked
    GROUP BY tenth
)
SELECT *,
       CASE WHEN round(sum(total_sales) OVER (), 2) > 0
            THEN sum(total_sales) OVER (ORDER BY decile) / sum(total_sales) OVER ()
       END AS cumulative_share
FROM deciles
