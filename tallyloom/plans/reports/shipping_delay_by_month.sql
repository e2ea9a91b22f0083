WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start,
           count(*) FILTER (ship_date >= order_date) AS shipped_lines,
           count(*) FILTER (ship_date IS NULL) AS no_ship_date_lines,
           count(*) FILTER (ship_date < order_date) AS early_lines,
           list_sort(list((ship_date - order_date)::INTEGER) FILTER (ship_date >= order_date)) AS delays
    FROM sales_data
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       list_avg(delays) AS avg_days,
       delays[(shipped_lines + 1) // 2] AS median_days,
       delays[(9 * shipped_lines + 9) // 10] AS p90_days,
       delays[-1] AS max_days
FROM months
