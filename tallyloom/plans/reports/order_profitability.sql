SELECT order_id,
       min(order_date) AS order_date,
       count(*) AS line_count,
       count(*) FILTER (profit <= 0) AS loss_lines,
       round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       if(total_sales = 0, 0, total_profit / total_sales) AS order_margin,
       if(total_profit > 0, 'Profitable', 'Loss') AS profit_status,
       total_sales > 200 AS high_value
FROM sales_data
GROUP BY order_id
