SELECT year(order_date) AS year,
       round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       round(avg(profit_margin), 4) AS avg_profit_margin
FROM sales_data
GROUP BY ALL
