SELECT order_date,
       round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       avg(profit_margin) AS avg_profit_margin,
       count(DISTINCT order_id) AS total_orders
FROM sales_data
WHERE order_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
GROUP BY order_date
