SELECT profit_status,
       count(*) AS line_count,
       count(*) / (SELECT count(*) FROM sales_data) AS line_share,
       count(DISTINCT order_id) AS order_count,
       round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit
FROM ${profit_analysis}
GROUP BY profit_status
