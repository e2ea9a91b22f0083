SELECT date_trunc('month', order_date)::DATE AS month, sum(sales) AS total_sales
FROM sales_data
GROUP BY ALL
