WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start,
           sum(coalesce(sales, 0)) AS month_sales, sum(coalesce(profit, 0)) AS month_profit,
           avg(coalesce(discount, 0)) AS avg_discount, avg((coalesce(profit, 0) <= 0)::INTEGER) AS loss_share
    FROM order_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT category, month_start,
       round(month_sales, 2) AS total_sales,
       round(month_profit, 2) AS total_profit,
       coalesce(total_profit / nullif(total_sales, 0), 0) AS month_margin,
       coalesce(round(sum(month_profit) OVER whole_year, 2) / nullif(round(sum(month_sales) OVER whole_year, 2), 0), 0)
           AS year_margin,
       month_margin < year_margin - 1e-9 AS low_margin,
       avg_discount, loss_share
FROM months
WINDOW whole_year AS (PARTITION BY category, year(month_start))
