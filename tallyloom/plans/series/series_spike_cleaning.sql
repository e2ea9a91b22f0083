WITH calendar AS (
    SELECT category,
           unnest(generate_series(min(order_date), (SELECT max(order_date) FROM order_lines), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM order_lines
    WHERE category IS NOT NULL
    GROUP BY category
), days AS (
    SELECT category, order_date, round(coalesce(sum(sales), 0), 2) AS total_sales
    FROM calendar LEFT JOIN order_lines USING (category, order_date)
    GROUP BY category, order_date
), judged AS (
    SELECT *, total_sales::DECIMAL(18, 4) AS amount,
           median(amount) OVER nearby AS centre,
           mad(amount) OVER nearby AS spread
    FROM days
    WINDOW nearby AS (PARTITION BY category ORDER BY order_date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)
)
SELECT category, order_date, total_sales,
       centre::DOUBLE AS local_median,
       spread > 0 AND abs(amount - centre) > 5 * spread AS is_outlier,
       if(is_outlier, local_median, total_sales) AS cleaned_sales
FROM judged
