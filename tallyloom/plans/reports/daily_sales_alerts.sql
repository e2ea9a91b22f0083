WITH calendar AS (
    SELECT region,
           unnest(generate_series(min(order_date), (SELECT max(order_date) FROM order_lines), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM order_lines
    WHERE region IS NOT NULL
    GROUP BY region
), days AS (
    SELECT region, order_date, round(coalesce(sum(sales), 0), 2) AS total_sales
    FROM calendar LEFT JOIN order_lines USING (region, order_date)
    GROUP BY region, order_date
)
SELECT this.region, this.order_date, this.total_sales,
       avg(earlier.total_sales) AS expected_sales,
       stddev_samp(earlier.total_sales) AS baseline_sd,
       if(this.total_sales > expected_sales, 'high', 'low') AS direction
FROM (SELECT *, order_date - unnest(range(7, 57, 7))::INTEGER AS baseline_day FROM days) AS this
JOIN days AS earlier ON earlier.region = this.region AND earlier.order_date = this.baseline_day
GROUP BY this.region, this.order_date, this.total_sales
HAVING count(*) = 8 AND count(DISTINCT earlier.total_sales) > 1
   AND abs(this.total_sales - expected_sales) > 3 * baseline_sd
