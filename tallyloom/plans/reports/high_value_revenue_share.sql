SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) AS total_lines,
       round(sum(sales), 2) AS total_sales,
       count(*) FILTER (sales > 200) AS high_value_lines,
       round(sum(if(sales > 200, sales, 0)), 2) AS high_value_sales,
       round(sum(if(sales > 200, profit, 0)), 2) AS high_value_profit,
       if(total_sales > 0, high_value_sales / total_sales, NULL) AS sales_share
FROM sales_data
GROUP BY month_start
