SELECT round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_lines,
       round(avg(profit_margin), 4) AS avg_profit_margin
FROM sales_data
