WITH series AS (
    SELECT region, category, min(month_start) AS first_month, list(total_sales ORDER BY month_no) AS totals
    FROM ${region_category_series}
    GROUP BY region, category
)
SELECT region, category,
       (first_month + to_months(place::INTEGER - 1))::DATE AS change_month,
       round(list_sum(totals[place - 12:place - 1]), 2) AS sales_before,
       round(list_sum(totals[place:place + 11]), 2) AS sales_after,
       round(sales_after - sales_before, 2) AS level_shift
FROM (SELECT *, unnest(generate_series(13, len(totals) - 11)) AS place FROM series)
QUALIFY row_number() OVER (PARTITION BY region, category ORDER BY abs(level_shift) DESC, place) = 1
