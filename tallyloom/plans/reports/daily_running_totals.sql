WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM sales_data
), days AS (
    SELECT order_date, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit,
           row_number() OVER (ORDER BY order_date) AS day_no
    FROM calendar LEFT JOIN sales_data USING (order_date)
    GROUP BY order_date
)
SELECT order_date,
       round(sales, 2) AS total_sales,
       if(day_no >= 7, avg(round(sales, 2)) OVER (ORDER BY order_date ROWS 6 PRECEDING), NULL) AS avg_sales_7d,
       if(day_no >= 28, avg(round(sales, 2)) OVER (ORDER BY order_date ROWS 27 PRECEDING), NULL) AS avg_sales_28d,
       round(sum(sales) OVER year_so_far, 2) AS ytd_sales,
       round(sum(profit) OVER year_so_far, 2) AS ytd_profit
FROM days
WINDOW year_so_far AS (PARTITION BY year(order_date) ORDER BY order_date)
