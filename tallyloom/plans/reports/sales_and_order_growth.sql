WITH dated AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM sales_data),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM dated
), months AS (
    SELECT month_start, round(coalesce(sum(sales), 0), 2) AS total_sales, count(DISTINCT order_id) AS total_orders
    FROM calendar LEFT JOIN dated USING (month_start)
    GROUP BY month_start
)
SELECT this.*,
       if(m.total_sales > 0, (this.total_sales - m.total_sales) / m.total_sales, NULL) AS sales_growth_month,
       if(y.total_sales > 0, (this.total_sales - y.total_sales) / y.total_sales, NULL) AS sales_growth_year,
       if(m.total_orders > 0, (this.total_orders - m.total_orders) / m.total_orders, NULL) AS orders_growth_month,
       if(y.total_orders > 0, (this.total_orders - y.total_orders) / y.total_orders, NULL) AS orders_growth_year
FROM months AS this
LEFT JOIN months AS m ON m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS y ON y.month_start = this.month_start - INTERVAL 12 MONTH
