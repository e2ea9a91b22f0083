WITH lines AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM order_lines),
calendar AS (
    SELECT region, category,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM lines), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
    WHERE region IS NOT NULL AND category IS NOT NULL
    GROUP BY region, category
)
SELECT region, category, month_start,
       row_number() OVER (PARTITION BY region, category ORDER BY month_start)::INTEGER AS month_no,
       count(row_id) AS line_count,
       round(coalesce(sum(sales), 0), 2) AS total_sales
FROM calendar LEFT JOIN lines USING (region, category, month_start)
GROUP BY region, category, month_start
