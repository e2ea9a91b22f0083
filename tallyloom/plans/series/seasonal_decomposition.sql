WITH trends AS (
    SELECT *,
           list(total_sales) OVER (
               PARTITION BY region, category ORDER BY month_no ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
           ) AS around,
           CASE WHEN len(around) = 13 THEN (list_sum(around[1:12]) + list_sum(around[2:13])) / 24 END AS level,
           month(month_start) AS month
    FROM ${region_category_series}
    QUALIFY count(*) OVER (PARTITION BY region, category) >= 24
), effects AS (
    SELECT region, category, month,
           avg(total_sales - level) - avg(avg(total_sales - level)) OVER (PARTITION BY region, category) AS effect
    FROM trends
    GROUP BY region, category, month
)
SELECT region, category, month_start, total_sales,
       if(abs(level) < 1e-6, 0, level) AS trend,
       if(abs(effect) < 1e-6, 0, effect) AS seasonal,
       if(abs(total_sales - level - effect) < 1e-6, 0, total_sales - level - effect) AS remainder
FROM trends JOIN effects USING (region, category, month)
