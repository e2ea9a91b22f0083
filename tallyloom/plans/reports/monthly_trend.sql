SELECT date_trunc('month', order_date)::DATE AS month_start,
       round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity
FROM sales_data
WHERE order_date IS NOT NULL
GROUP BY ALL
