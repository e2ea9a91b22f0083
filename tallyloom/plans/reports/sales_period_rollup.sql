SELECT grain,
       CASE WHEN grain <> 'all' THEN date_trunc(grain, order_date)::DATE END AS period_start,
       round(sum(sales), 2) AS total_sales,
       round(sum(profit), 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       avg(profit_margin) AS avg_profit_margin,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_lines
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year', 'all']) AS grain FROM sales_data)
GROUP BY ALL
