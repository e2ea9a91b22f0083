SELECT grouping(year, region, category, segment)::INTEGER AS rolled_up,
       year, region, category, segment,
       round(sum(coalesce(sales, 0)), 2) AS total_sales,
       round(sum(coalesce(profit, 0)), 2) AS total_profit,
       sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
       avg(coalesce(profit / nullif(sales, 0), 0)) AS avg_profit_margin,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_lines
FROM (SELECT *, year(order_date) AS year FROM order_lines)
GROUP BY CUBE (year, region, category, segment)
HAVING count(*) > 0
