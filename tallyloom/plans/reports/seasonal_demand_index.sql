WITH months AS (
    SELECT sub_category, year(order_date) AS year, month(order_date) AS month, sum(quantity) AS quantity
    FROM order_lines
    WHERE sub_category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), used AS (
    SELECT sub_category, year, sum(quantity) AS year_quantity, unnest(range(1, 13)) AS month
    FROM months
    GROUP BY sub_category, year
    HAVING sum(quantity) > 0
)
SELECT sub_category, month,
       count(*) AS years_used,
       sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
       avg(12 * coalesce(quantity, 0) / year_quantity) AS seasonal_index
FROM used LEFT JOIN months USING (sub_category, year, month)
GROUP BY sub_category, month
